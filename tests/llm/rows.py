"""Small document tables that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, fp string, runs string, _copy string"
WORDS = "red blue green stone river cloud paper window summer winter music garden silver copper candle bridge".split()


def prose(seed: int, n: int, marks: bool = True) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (f"{pick.randint(10, 99)}x" if k % 3 == 0 else "") + ("." if marks and k % 9 == 8 else "") for k in range(n))


def table(spark, texts, sources=None):
    """Documents with unique ids and extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "en", (sources or ["a"] * len(texts))[k], len(t or ""), "w", "f", "r", "c") for k, t in enumerate(texts)], SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank, tiny, accented, repeated and very long texts."""
    return [None, "", " \n\t ", "one", "Été à l'École — 東京 🙂", prose(1, 60), prose(1, 60), prose(2, 4000), "a" * 700, "x\x1cy  z"]
