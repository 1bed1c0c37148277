"""End-to-end tests for the five pipeline stages, using synthetic documents with injected defects and empty input."""

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import records, collect_tuples
from tests.llm.corpus import documents, random_text, with_conflicting_columns, words
from tickstrata.llm import plans
from tickstrata.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_applies_its_transformation(spark):
    rng = random.Random(1)
    texts = {
        n: "\n".join(random_text(rng, 30, vocabulary=10**6) for _ in range(4))
        for n in range(60)
    }
    rewrapped = " ".join(words(texts[1]))
    edge_cases = {
        60: None,
        61: "1234 ...",
        62: texts[0],
        63: f"{texts[2]}\nits own line",
        64: rewrapped,
        None: "no id",
    }
    edge_cases[65] = random_text(rng, 3000, vocabulary=10**6)
    rows = [
        (n, text, "en" if n else None, rng.choice(["a", "b", None]), None)
        for n, text in (texts | edge_cases).items()
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA),
        "row",
        "rest",
        "lines_kept",
        "score",
        "copies",
    )

    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = records(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert Counter(row[0] for row in rows) - id_counts["language_id"] == {60: 1, 61: 1}
    assert id_counts["language_id"] - id_counts["line_dedup"] == {62: 1}
    assert [
        (r["text"], r["n_chars"]) for r in outputs["line_dedup"] if r["doc_id"] == 63
    ] == [("its own line", 12)]
    assert id_counts["line_dedup"] - id_counts["near_duplicates"] == {64: 1, 5: 1}
    words_before_mix, words_after_mix = (
        sum(len(words(row["text"])) for row in outputs[name])
        for name in ("near_duplicates", "source_mix")
    )
    assert (
        abs(words_after_mix - 1.5 * words_before_mix) < 3000 + 2 * 120
        and max(id_counts["source_mix"].values()) == 2
    )
    assert {row["lines_kept"] for row in outputs["source_mix"]} == {"clash"}

    tokenizer = Tokenizer.from_file(plans.default_tokenizer())
    expected = Counter(
        token
        for row in outputs["source_mix"]
        for token in [*tokenizer.encode(row["text"]).ids, 0]
    )
    assert (
        Counter(
            np.frombuffer(
                b"".join(row["ids"] for row in outputs["packing"]), "<u2"
            ).tolist()
        )
        == expected
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
