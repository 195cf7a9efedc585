"""The whole pipeline over rows made up for the tests, with odd ids."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=40):
    numbers = random.Random(seed)
    common = ["the", "and", "of", "that", "with"]
    return " ".join(numbers.choice(common) if i % 2 else "".join(numbers.choices("abcdefgh", k=5)) for i in range(n))


def test_each_group_keeps_one_row_and_each_text_of_its_own_stays(spark, tmp_path):
    # "zorkhead" stands for toxic language
    rows = [(i, prose(i), "en") for i in range(200)] + [(i, prose(i) + " zorkhead zorkhead", "en") for i in range(200, 260)]
    labels = [(i, 1, int(i >= 200)) for i in range(0, 260, 2)]
    clean = [r[1] for r in rows[:200]]
    rows += [
        (0, prose(0), "en"),  # a repeated row
        (1, prose(301), None),  # other texts under known or missing ids
        (2, prose(302), "en"),
        (None, prose(303), "en"),
        (None, prose(304), None),
        (None, prose(2), "en"),  # copies under other ids
        (201, prose(3) + " more", "en"),
        (3, prose(305) + " zorkhead zorkhead", "en"),
        (4, "", "en"),
        (None, None, None),
    ]
    clean += [prose(i) for i in range(301, 305)]
    docs = spark.createDataFrame([(i, t, lang, None, 7) for i, t, lang in rows], SCHEMA)
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs.coalesce(1)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r.text.removesuffix(" more") for r in kept.collect()) == sorted(clean)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("piece = 0").count() == len(clean)
