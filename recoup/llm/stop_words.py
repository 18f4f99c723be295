"""Common English, German, French and Spanish stop words, expected in any natural-language prose."""

STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())
