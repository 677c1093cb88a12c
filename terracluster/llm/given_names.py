"""Given names by gender and script, each in one list only.

Left out are names that far more often are another word or a place before a capital
letter, such as Will, May, June, Virginia or Jordan.
"""

from __future__ import annotations

_FEMALE_LATIN = """
Anna Maria Emma Laura Julia Sarah Marie Claire Sophie Camille Elena Carmen Lucia Isabel Helga Ingrid Ursula Monika Alice
Grace Susan Karen Nancy Linda Abigail Ada Adele Adriana Agatha Agnes Agnieszka Aicha Aisha Aleksandra Alexandra Alexis
Alicia Alina Alison Allison Alma Amalia Amanda Amber Amelia Amélie Amina Amira Amy Ana Anastasia Andrea Angela Angelica
Angelika Angelina Angélique Anita Anja Anke Ann Anne Annette Annie Annika Antje Antonia Araceli Ariana Arlene Asha Ashley
Astrid Audrey Aurelia Aurora Ayesha Ayşe Barbara Beata Beate Beatrice Beatriz Becky Belinda Bernadette Bernice Bertha Bessie
Beth Bethany Betty Beverly Bianca Birgit Bonnie Brenda Brianna Bridget Brigitte Britta Brittany Caitlin Carina Carla Carol
Carole Caroline Carolyn Carrie Cassandra Catalina Catherine Cathy Cecilia Cécile Céline Chantal Charlene Charlotte Cheryl
Chiara Chloe Chloé Christa Christiane Christina Christine Cindy Clara Clarissa Claudia Colleen Concepción Connie Constance
Consuelo Cora Corinna Corinne Cornelia Courtney Cristina Cynthia Dagmar Daniela Danielle Daphne Deborah Debra Deepa Delia
Delphine Denise Diana Diane Dolores Dominika Donna Dora Doreen Doris Dorothea Dorothy Edith Edna Eileen Elaine Eleanor
Elfriede Eliana Elisa Elisabeth Elise Elizabeth Elke Ella Ellen Elodie Eloise Elsa Elsie Elvira Emilia Emily Encarnación
Erica Erika Erin Esmeralda Esperanza Estelle Esther Ethel Eugenia Eugénie Eva Evelyn Ewa Fabienne Fatima Fátima Federica
Felicia Felicity Fernanda Fiona Florence Frances Francesca Francine Françoise Franziska Frieda Friederike Gabriela Gabriele
Gabriella Gabrielle Gail Gemma Geneviève Geraldine Gerda Gertrude Gianna Gina Giovanna Gisela Gisèle Giulia Gladys
Gloria Graciela Greta Gretchen Gudrun Guadalupe Gwen Gwendolyn Hanna Hannah Hannelore Harriet Hazel Heather Heidi Heike
Helen Helena Helene Hélène Henrietta Hilary Hilda Hildegard Ida Ildikó Ilse Imke Ines Inés Inge Inmaculada Irena Irene Irina
Iris Irma Irmgard Isabella Isabelle Jackie Jacqueline Jana Jane Janet Janice Janine Jasmin Jasmine Jeanette Jeanne Jennifer
Jenny Jessica Jill Joan Joanna Joanne Jocelyn Johanna Josefa Josefina Josephine Joséphine Joyce Juana Juanita Judith Judy
Julie Juliet Juliette Justine Jutta Kaitlyn Karin Karina Karla Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy
Katie Katja Katrin Kavita Kayla Kelly Kendra Kerstin Kim Kimberly Kirsten Krista Kristen Kristin Kristina Krystyna Lakshmi
Lara Larissa Latoya Lauren Laurence Layla Lea Leah Leila Lena Leonor Leslie Leticia Lila Lilian Liliana Lillian Lina Lindsay
Lindsey Lisa Lois Lola Lora Lorena Loretta Lori Lorraine Louise Lucie Lucille Lucinda Lucy Ludmila Luisa Luise Lydia
Lynn Mabel Madeleine Madeline Madison Magdalena Maite Małgorzata Mandy Manuela Marcela Marcia Margaret Margarita Margaux
Margot Marguerite Mariana Marianne Marie-Claire Marie-France Marie-Louise Marie-Thérèse Marilyn Marina Marion Marisa Marisol
Marjorie Marlene Marlies Marta Martha Martina Martine Mary Mathilde Matilda Maureen Maxine Megan Mei Melanie Mélanie Melinda
Melissa Mercedes Meredith Mia Michaela Michele Michelle Mildred Mina Mireille Miriam Mona Monica Monique Montserrat
Muriel Myra Myriam Myrtle Nadia Nadine Nadja Naomi Natalia Natalie Natasha Nathalie Nicole Nicoletta Nina Noelle Noemi Nora
Norma Nuria Odette Olga Olivia Ornella Paige Pamela Paola Patricia Patrizia Paula Paulette Paulina Pauline Peggy Penelope
Penny Petra Phyllis Pilar Priya Priscilla Rachel Ramona Raquel Rebecca Regina Renate Renée Rhonda Rita Roberta Rocío Romina
Rosa Rosalie Rosalind Rosario Rosemarie Rosemary Rosie Roxanne Ruth Sabine Sabrina Sally Samantha Sandra Sara Selma Serena
Shannon Sharon Sheila Shelly Sherry Shirley Sibylle Sigrid Silke Silvia Simone Sofia Sofía Solange Sonia Sonja Sophia Stacey
Stacy Stefanie Stella Stephanie Stéphanie Sunita Susana Susanne Suzanne Svenja Svetlana Sylvia Sylvie Tabea Tamara Tammy
Tania Tanja Tanya Tara Tatiana Teresa Thelma Theresa Thérèse Tiffany Tina Tracy Traudl Trudy Ulrike Uta Ute Valentina Valeria
Valerie Valérie Vanessa Vera Verena Verónica Veronica Véronique Vicki Victoria Viktoria Viola Violeta Virginie Vivian Waltraud
Wanda Wendy Whitney Wilhelmina Wilma Xenia Ximena Yasmin Yolanda Yuki Yvette Yvonne Zainab Zoe Zoé Zofia
"""

_MALE_LATIN = """
John James Robert Michael David Thomas Peter Paul Pierre Jean Louis Antoine Carlos Miguel Pedro Javier Hans Klaus Stefan
Jürgen Henry George Frank Kevin Aaron Abdul Abdullah Abraham Achim Adam Adolfo Adrian Adrián Adrien Ahmed Aidan Akira Alain
Alan Albert Alberto Albrecht Alejandro Aleksander Alessandro Alex Alexander Alexandre Alexei Alfonso Alfred Alfredo Ali Allan
Allen Alois Álvaro Alvin Amir Amit Anders Andre André Andreas Andrés Andrew Andrzej Andy Ángel Anil Anthony Antonio Archibald
Armand Armando Arnaud Arnold Arthur Arturo Arun Ashok Augustin Aurélien Austin Axel Baptiste Barry Bartholomew Bastian Bastien
Ben Benedikt Benjamin Benoît Bernard Bernardo Bernd Bernhard Bert Bertrand Björn Bob Bobby Boris Brad Bradley Brandon Brendan
Brent Brett Brian Bruce Bruno Bryan Burkhard Byron Caleb Calvin Cameron Carl Carsten Casey Cecil Cedric Cédric César Charles
Charlie Chester Chris Christian Christof Christoph Christophe Christopher Claude Claudio Clayton Clément Clemens Clifford
Clinton Clyde Colin Conrad Corey Cornelius Craig Cristian Curtis Cyril Damien Damian Dan Daniel Danny Dario Darius Darrell
Darren Dave Dennis Derek Derrick Detlef Didier Diego Dieter Dietmar Dietrich Dimitri Dirk Dmitri Domingo Dominic Dominik
Dominique Don Donald Doug Douglas Duncan Dustin Dwayne Dwight Dylan Eberhard Eckhard Eddie Edgar Edmund Eduardo Edward Edwin
Egon Elias Elijah Elliot Elmer Emil Emile Émile Emilio Emmanuel Enrico Enrique Eric Erich Erik Ernest Ernesto Ernst Erwin
Esteban Étienne Ethan Eugene Eugen Evan Fabian Fabien Fabio Fabrice Farid Federico Felipe Felix Félix Ferdinand Fernando
Filip Florian Floyd Francesco Francis Francisco Franck Franco François Franklin Frans Franz Fred Frédéric Freddie Frederick
Friedhelm Friedrich Fritz Gabriel Gary Gaston Gavin Geoffrey Georg Georges Gérard Gerald Gerard Gerardo Gerd Gerhard Gernot
Gilbert Gilberto Gilles Giorgio Giovanni Giuseppe Glen Glenn Gonzalo Gordon Graham Greg Gregor Gregory Grégoire Grzegorz
Guido Guillaume Guillermo Günter Günther Gunther Gustav Gustavo Hamid Hannes Hans-Jürgen Hans-Peter Harald Hartmut Harold
Harry Harvey Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helge Helmut Hendrik Henri Henrik Herbert Herman Hermann
Hernán Hiroshi Holger Horst Howard Hubert Hugh Hugo Humberto Ian Ibrahim Ignacio Igor Ilya Imran Ingo Isaac Isaiah Ismael
Ivan Iván Jack Jackson Jacob Jacques Jaime Jake Jakob Jamal Jan Janusz Jared Jason Jay Jean-Baptiste Jean-Claude Jean-François
Jean-Jacques Jean-Louis Jean-Luc Jean-Marc Jean-Marie Jean-Michel Jean-Paul Jean-Philippe Jean-Pierre Jeff Jeffrey Jens Jeremy
Jérémy Jermaine Jerome Jérôme Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Jochen Joe Joel Joël Johan Johann Johannes Jon
Jonas Jonathan Jorge Jörg José Josef Joseph Josh Joshua Juan Julian Julien Julio Julius Jun Justin Kai Karim Karl Karl-Heinz
Karsten Kaspar Keith Ken Kenji Kenneth Kent Konrad Konstantin Krishna Krzysztof Kurt Kyle Lars Larry Laurent Lawrence Lee
Leo Leon Léon Leonard Leonardo Leopold Leroy Lester Lewis Liam Lionel Lloyd Logan Lorenz Lorenzo Lothar Louis-Philippe Luc
Luca Lucas Lucien Ludovic Ludwig Luigi Luis Lukas Łukasz Luke Lutz Mahmoud Malcolm Manfred Manuel Marc Marc-Antoine Marcel
Marcelo Marcin Marco Marcos Marcus Marek Mario Marius Mark Marko Markus Marshall Martin Martín Marvin Mateo Mathias Mathieu
Mathis Matt Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxim Maxime Maximilian Mehmet Melvin Michał Michel Mikael
Mike Mikhail Milton Mitchell Mohamed Mohammad Mohammed Morgan Morris Moritz Muhammad Mustafa Nathan Nathaniel Neil
Nelson Nicholas Nick Nico Nicolas Nicolás Niels Nikolai Nikolaus Nils Noah Noel Norbert Norman Octavio Olaf Oleg Oliver
Olivier Omar Orlando Oscar Óscar Oskar Osvaldo Otto Owen Pablo Paolo Pascal Patrice Patrick Paweł Percy Perry Phil Philip
Philipp Philippe Phillip Pierre-Yves Piotr Rafael Raimund Rainer Raj Rajesh Ralf Ralph Ramón Randall Randy Raphael Raphaël
Rashid Raúl Ravi Raymond Reginald Reiner Reinhard Rémi René Ricardo Richard Rick Ricky Roberto Roderick Rodney Rodolfo
Rodrigo Roger Roland Rolf Romain Roman Ronald Ronnie Ross Roy Rubén Rüdiger Rudolf Rudolph Rupert Russell Ryan Salvador Sam
Samir Samuel Sanjay Scott Sean Sebastian Sebastián Sébastien Serge Sergei Sergio Seth Shane Shaun Shawn Sidney
Siegfried Sigmund Silvio Simon Spencer Stanislav Stanley Stefano Steffen Stephan Stéphane Stephen Steve Steven Stewart Stuart
Sven Sylvain Takeshi Tanner Ted Terrence Terry Theo Theodor Theodore Théo Thibault Thierry Thorsten Tim Timothy Tobias Todd
Tom Tomás Tomasz Tommy Tony Torsten Travis Trevor Tristan Troy Tyler Udo Ulrich Umberto Uwe Valentin Vernon Vicente Victor
Viktor Vijay Vincent Vincenzo Vladimir Volker Wade Waldemar Walter Warren Wayne Werner Wesley Wilfried Wilhelm Willard William
Willie Winfried Winston Wojciech Wolfgang Xavier Yann Yannick Yusuf Yves Zachary
"""

_FEMALE_CYRILLIC = """
Анна Мария Елена Ольга Наталья Ирина Светлана Татьяна Екатерина Людмила Александра Алина Алиса Алла Анастасия Ангелина
Антонина Валентина Валерия Варвара Вероника Виктория Галина Дарья Диана Евгения Евдокия Елизавета Жанна Зинаида Зоя Инна
Карина Кира Клавдия Кристина Ксения Лариса Лидия Любовь Маргарита Марина Надежда Наталия Нина Оксана Олеся Полина Раиса
Регина Римма Серафима Снежана София Софья Таисия Тамара Ульяна Юлия Яна
"""

_MALE_CYRILLIC = """
Иван Пётр Алексей Сергей Дмитрий Николай Михаил Андрей Владимир Борис Александр Анатолий Антон Аркадий Арсений Артём Артур
Богдан Вадим Валентин Валерий Василий Виктор Виталий Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий
Даниил Данила Денис Евгений Егор Ефим Захар Игорь Илья Иосиф Кирилл Константин Лев Леонид Макар Максим Марк Матвей Никита
Олег Павел Петр Роман Руслан Семён Станислав Степан Тимофей Тимур Фёдор Филипп Эдуард Юрий Яков Ярослав
"""

GIVEN_NAMES = {
    "female-latin": _FEMALE_LATIN.split(),
    "male-latin": _MALE_LATIN.split(),
    "female-cyrillic": _FEMALE_CYRILLIC.split(),
    "male-cyrillic": _MALE_CYRILLIC.split(),
}
