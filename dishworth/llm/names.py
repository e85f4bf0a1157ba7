"""Reference data on personal names for the surrogate generator, by script."""

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """
        alice amanda amy anna barbara camille carmen catherine charlotte chloé claire claudia
        elena elizabeth emily emma fatima giulia hannah helen isabel jane jennifer jessica julia
        karen katrin laura linda lisa lucía margaret maria maría marie mary monika nancy nathalie
        olivia patricia petra priya rachel sabine sarah sofia sophie susan ursula
    """.split(),
    (
        "LATIN",
        "male",
    ): """
        ahmed andreas andrew antonio bob brian carlos charles christopher daniel david diego
        edward françois george giovanni hans henry jacques james javier john jorge josé joseph
        juan jürgen kevin klaus louis luis manuel marco mark matthew michael miguel nicolas pablo
        paul peter philippe pierre rahul richard robert stefan thomas william wolfgang
    """.split(),
    (
        "CYRILLIC",
        "female",
    ): """
        анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия
    """.split(),
    (
        "CYRILLIC",
        "male",
    ): """
        александр алексей андрей борис владимир дмитрий иван максим михаил николай павел сергей
    """.split(),
    (
        "GREEK",
        "female",
    ): "αναστασία βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία".split(),
    (
        "GREEK",
        "male",
    ): "ανδρέας γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος".split(),
}

# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Lowercase particles that can start a surname.
PARTICLES = (
    "bin, da, de, de la, del, di, dos, du, van, van den, van der, von, von der".split(
        ", "
    )
)

# Consonants and vowels used to generate synthetic words.
ALPHABETS = {
    "LATIN": ("bdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρτφχ", "αειοω"),
}

# Surname suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_ENDINGS = """
    ová ova eva skaya ska dóttir ov ev sky ski
    ова ева ина ская ов ев ин ский
    ου ος ης ας
""".split()
