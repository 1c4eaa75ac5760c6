"""Titles and given names by gender, used to find personal names and to replace them."""

# Titles before a name, with the gender they tell ("" if none).
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "", "Prof": "", "Herr": "m", "Frau": "f",
    "Monsieur": "m", "Madame": "f", "Mademoiselle": "f", "Señor": "m", "Señora": "f",
    "Господин": "m", "Госпожа": "f",
}

# Small words inside a name, as in Ludwig van Beethoven.
PARTICLES = "al bin da de del della den der di dos du la le ten ter van von y zu".split()

# Common given names: (script, gender) -> names.
GIVEN_NAMES = {
    ("latin", "f"): """
        Agnes Alexandra Alice Alicia Amanda Amelia Amy Ana Andrea Angela Anna Anne Annika Antonia
        Astrid Barbara Beatriz Birgit Brigitte Camille Carla Carmen Caroline Catherine Charlotte
        Christina Christine Claire Clara Claudia Cristina Deborah Diana Dorothy Eleanor Elena
        Elisabeth Elizabeth Ellen Elsa Emilia Emily Emma Eva Fatima Franziska Gabriela Gabriele
        Greta Hannah Heike Helen Helena Helga Ingrid Inés Irene Isabel Jacqueline Jane Janet
        Jennifer Jessica Joan Johanna Josephine Judith Julia Juliette Karen Karin Katharina
        Katherine Kathleen Kimberly Laura Lena Linda Lisa Louise Lucia Lucy Léa Magdalena Manon
        Margaret Margarita Maria Marie Marta Martha Martina Mary Mercedes Michelle Monika Mónica
        Nancy Natalia Nathalie Nicole Nina Olivia Pamela Patricia Paula Petra Pilar Rachel Raquel
        Rebecca Renate Rosa Ruth Sabine Sandra Sara Sarah Silvia Simone Sofia Sofía Sophie Stefanie
        Stephanie Susan Susanne Sylvie Teresa Ulrike Ursula Valentina Valérie Vanessa Veronica
        Victoria Virginia Yvonne Zoe""".split(),
    ("latin", "m"): """
        Adam Adrian Alain Alan Albert Alberto Alejandro Alexander Alexandre Alfred Ali Andreas
        Andrew Anthony Antoine Antonio Arthur Benjamin Bernard Bernd Brian Bruno Carl Carlos Charles
        Christian Christoph Christopher Claude Daniel David Diego Dieter Dominik Edward Emmanuel
        Enrique Eric Erich Ernst Felipe Felix Fernando Florian Francisco Frank Franz François
        Friedrich Frédéric Gabriel Georg George Gerald Gerhard Gregory Guillaume Gustav Günter Hans
        Harald Heinrich Heinz Helmut Henri Henry Hugo Ignacio Jacques Jakob James Javier Jean
        Jeffrey Joachim Johann Johannes John Jonathan Jorge Joseph Joshua José Juan Julien Jürgen
        Karl Kenneth Kevin Klaus Kurt Laurent Leon Louis Luca Lucas Luis Lukas Manfred Manuel Marc
        Marcel Marco Marcos Mario Mark Markus Martin Matthew Matthias Maximilian Michael Miguel
        Mohammed Moritz Nicholas Nicolas Olivier Oscar Otto Pablo Patrick Paul Peter Philip Philipp
        Philippe Pierre Rafael Rainer Ralf Ramón Raúl Ricardo Richard Robert Roberto Roger Roland
        Ronald Samuel Santiago Sebastian Sergio Simon Stefan Stephen Steven Sven Thierry Thomas
        Timothy Tobias Uwe Vincent Walter Werner William Wolfgang Xavier Yves Álvaro""".split(),
    ("cyrillic", "f"): """
        Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения
        Екатерина Елена Елизавета Жанна Зинаида Инна Ирина Ксения Лариса Лидия Любовь Людмила
        Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара
        Татьяна Юлия""".split(),
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валентин Валерий Василий Виктор
        Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Денис Дмитрий Евгений Егор
        Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман
        Руслан Сергей Степан Фёдор Юрий Ярослав""".split(),
}

# Endings of made-up given names.
GIVEN_ENDINGS = {("latin", "f"): "na", ("latin", "m"): "do", ("cyrillic", "f"): "на", ("cyrillic", "m"): "ян"}

# First consonants, vowels and last consonants of the syllables of made-up names.
SYLLABLES = {
    "latin": ("b br d dr f fl g gr h k kl l m n p r s st t tr v w".split(), "a e i o u".split(),
              "l m n r s t x ld nd ng rn sk".split()),
    "cyrillic": ("б бр в г гр д др ж з к кр л м н п р с ст т ф х ш".split(), "а е и о у".split(),
                 "в з к л м н р с т ль нд рт".split()),
}
