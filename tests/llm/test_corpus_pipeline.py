"""The corpus stages in a row, from raw documents made up for the test to packed sequences."""

import random

import corpus_pipeline


def test_documents_become_packed_sequences(spark, tmp_path):
    rng = random.Random(12)

    def prose(n):
        return " ".join(rng.choice(["the", "cat", "sat", "on", "mats"]) + rng.choice("abcdefgh") * rng.randrange(3) for _ in range(n))
    first = prose(120)
    texts = [first, "  " + first, first + " once more", None, "", "12 !", *[prose(rng.randrange(40, 200)) for _ in range(30)]]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), 7, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, lang_pred int, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    known = dict(corpus_pipeline.STAGES)["language_id"](spark, docs, str(tmp_path))
    assert known.columns == docs.columns and {r["doc_id"] for r in known.collect()} == set(range(len(texts))) - {3, 4, 5}
    assert known.where("lang_pred <> 7 or lang <> 'en'").isEmpty()
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({r["doc_id"] for r in packed} & {0, 1, 2}) == 1 and not {r["doc_id"] for r in packed} & {3, 4, 5}
    ends = {}
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 2048
