"""The stages from raw documents to a training mix, one after the other, on
made-up documents with NULL, empty and repeated rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from meterflow.llm.tables import stored

KIND = "doc_id long, text string, lang string, source string, n_chars long"


def _words(letters: str, count: int, rng: random.Random) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def test_stages_in_order(spark, scratch):
    rng = random.Random(4)
    words = {"aa": _words("abcdefgh", 300, rng), "zz": _words("qrstuvwx", 300, rng)}

    def text(lang: str, n: int = 80) -> str:
        return " ".join(rng.choices(words[lang], k=n))

    clean = [(lang, text(lang)) for lang in ("aa", "zz") * 40]
    question = text("aa", 30)
    near = clean[0][1].rsplit(" ", 1)[0] + " ending"
    rows = [(i, t, lang, "s1" if i % 3 else None, len(t)) for i, (lang, t) in enumerate(clean)]
    rows += [(None, clean[1][1], "zz", "s1", None), rows[2], (200, clean[3][1].replace(" ", "\n"), None, None, None)]
    rows += [(201, near, "aa", "s2", 1), (202, text("aa") + " " + question + " " + text("aa"), "aa", "s2", 1)]
    rows += [(203, None, "aa", "s2", None), (204, "", None, "s2", 0), (205, " 12 ... ", "zz", None, 8)]
    spark.createDataFrame(rows, KIND).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([("q1", question), (None, None), ("q2", "")], "item_id string, text string").write.parquet(scratch + "/benchmark.parquet")

    def after(documents) -> Counter:
        assert documents.columns == [c.split()[0] for c in KIND.split(", ")]
        return Counter(" ".join((r.text or "").split()) for r in documents.collect())

    documents, left = spark.read.parquet(scratch + "/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stored(stage(spark, documents, scratch), "stage")
        left.append(after(documents))
    language, exact, similar, benchmarks = left
    texts = {t for _, t in clean}
    contaminated = rows[-4][1]
    assert language == Counter(" ".join(r[1].split()) for r in rows if r[1] and any(c.isalpha() for c in r[1]))
    assert exact == Counter(texts | {near, contaminated})
    assert similar in (exact - Counter([near]), exact - Counter([clean[0][1]]))
    assert benchmarks == similar - Counter([contaminated])

    mix = corpus_pipeline.run(spark, scratch)
    taken = Counter(r.text for r in mix.select("text").collect())
    assert taken and {" ".join(t.split()) for t in taken} <= set(benchmarks)
