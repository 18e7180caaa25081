"""Stop words, whose frequency distinguishes prose from lists, menus and noise."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliary verbs in four languages.
_BY_LANGUAGE = {
    "English": """a about all also an and are as at be been but by can for from had has have he her his i if in is it
        its more not of on or our she so that the their there they this to was we were when which who will with you""",
    "German": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in
        ist mit nach nicht noch oder sich sie sind um und von war wie wir wird zu zum""",
    "French": """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas
        plus pour que qui sa se son sont sur un une vous""",
    "Spanish": """a al como con de del el en es esta este ha la las le lo los más no o para pero por que se sin sobre
        su sus un una y ya""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
