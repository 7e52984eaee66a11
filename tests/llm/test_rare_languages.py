"""Quality limits of a language with few trusted texts; both languages are made up for this test."""

import random

from ledgerline.llm import quality


def test_a_rare_language_has_limits_of_its_own(spark):
    rng = random.Random(9)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(100))

    rows = [(k, text("aeioulmnrst"), "common") for k in range(1500)] + [(k, text("bgk"), "rare") for k in range(2000, 2020)]
    rows += [(3000, text("aeioulmnrst"), "rare")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = documents.where("doc_id < 2005").select("doc_id")
    found = {r.doc_id: r.good for r in quality.judge(documents, trusted).where("doc_id >= 2000").collect()}
    assert found == {k: k != 3000 for k in found} and len(found) == 21
