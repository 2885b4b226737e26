"""Small made-up corpora, with odd rows, and plain versions of word splitting."""

import random
import re

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "per", "sta", "tor", "vel") for b in ("n", "ri", "sa", "tum", "x", "é")]
SCHEMA = "doc_id long, text string, lang string, Score string, part string, shard string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def blank_words(text, lower=False):
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall("[^\x20\x09-\x0D]+", text)


def odd_texts():
    """NULL, empty, blank, short, very long and repeated texts, copies and near copies."""
    base, long = prose(1, 120), prose(2, 9000)
    near = base.split()
    near[60] = "changed"
    return [
        None, "", " \n\t", "one", "one", "two words", base, base, " ".join(near), base.upper(), long, long + " end",
        prose(3, 40) + " " + base[:300], prose(4, 30), "A\x00b c d e \U0001F600 f", base[:300] + "\n" + prose(5, 200),
    ]


def documents(spark, texts=None):
    """``texts`` with ids 0, 1, 2 ... and columns whose names operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", "x", None, "y") for i, t in enumerate(odd_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, SCHEMA)
