"""Stop words used to identify natural-language prose."""

# The most common function words in English, German, French and Spanish, one line per language.
_STOP_WORDS_BY_LANGUAGE = """
the of and to a in is for that it was with on by as be this at are from have not or
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
de la le et les des en un du une que est pour qui dans par pas au sur avec ne il
de la que el en y los del se las por un para con no una su al es lo como
"""

STOP_WORDS = tuple(dict.fromkeys(_STOP_WORDS_BY_LANGUAGE.split()))
