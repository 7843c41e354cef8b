"""Small documents for tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = {"en": "the of river stone walks under bright morning with quiet letters", "de": "der und über straße nicht schöne häuser gegen abend ganz leise"}


def documents(spark, n=60, seed=3):
    """Texts of two languages with copies, near copies, repeated lines, an empty, a blank and
    a null text, one without letters, one very long, null columns, and a column whose name
    operators use too."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        lang = "de" if i % 3 == 0 else "en"
        words = [draw.choice(WORDS[lang].split()) + draw.choice(["", "", "en", "ly"]) for _ in range(draw.randint(5, 90))]
        rows.append([i * 7, " ".join(words).capitalize() + ".", lang, f"s{i % 4}"])
    rows += [[1000, rows[1][1], "en", "s1"], [1001, rows[2][1] + " more", None, None], [1002, "", "en", "s1"], [1003, None, "en", None], [1004, " \n", None, "s2"]]
    rows += [[1005, "12 + 34 = 46 !!", None, "s3"], [1006, ("Repeat this line as it is, again and again.\n" * 300), "en", "s0"], [1007, "x" * 5000, None, "s0"]]
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "clash") for r in rows], SCHEMA)
