"""Static, corpus-independent language reference data."""

# The most common function words of English, German, French and Spanish.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
