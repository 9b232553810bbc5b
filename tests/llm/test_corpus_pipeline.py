"""End-to-end pipeline tests on a synthetic corpus with toxic text, duplicates and repeated passages."""

from tokenizers import Tokenizer

import corpus_pipeline
from shoptally.llm.queries import TOKENIZER_FILE
from shoptally.sources.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    generate_text,
    to_multiset,
    write_table,
)

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, length string"
)


def write_lake(folder, texts, labels):
    write_table(folder, "labels", labels, "doc_id long, toxic int")
    docs = [
        (doc_id, text, "en", None, len(text) if text else None, "clash")
        for doc_id, text in texts
    ]
    return write_table(folder, "documents", docs, DOCUMENTS_SCHEMA)


def test_stages_remove_toxic_documents_duplicates_and_repeated_passages(
    spark, tmp_path, tokenizer_dir
):
    passage = generate_text(999, 60)
    clean_docs = [(seed, generate_text(seed, 200)) for seed in range(60)]
    clean_docs += [(70, None), (71, ""), (None, "no id"), (72, generate_text(72, 5000))]
    toxic_docs = [
        (seed, f"{generate_text(seed, 90)} grobnak {generate_text(-seed - 500, 90)}")
        for seed in range(100, 130)
    ]
    duplicate_docs = [
        (200, clean_docs[0][1]),
        (201, replace_random_words(clean_docs[1][1], 0, 2)),
        clean_docs[2],
    ]
    shared_passage_docs = [
        (300, f"A{passage}B {generate_text(300, 50)}"),
        (301, f"C{passage}D"),
    ]
    labels = [(doc_id, 0) for doc_id, _ in clean_docs[:50]] + [
        (doc_id, 1) for doc_id, _ in toxic_docs[:20]
    ]
    lake_dir = write_lake(
        tmp_path, clean_docs + toxic_docs + duplicate_docs + shared_passage_docs, labels
    )

    docs_df = source_df = spark.read.parquet(f"{lake_dir}/documents.parquet")
    final_docs = clean_docs + [(300, f"AB {generate_text(300, 50)}"), (301, "CD")]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [
            clean_docs + duplicate_docs + shared_passage_docs,
            clean_docs + shared_passage_docs,
            final_docs,
        ],
    ):
        docs_df = materialize(stage(spark, docs_df, lake_dir), name)
        assert docs_df.schema == source_df.schema and to_multiset(
            docs_df.select("doc_id", "text")
        ) == to_multiset(expected)
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    reference = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, lake_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert to_multiset(token_counts_df) == to_multiset(
        (doc_id, len(reference.encode(text or "")) + 1) for doc_id, text in final_docs
    )


def test_empty_input_returns_no_sequences(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_lake(tmp_path, [], [])).isEmpty()
