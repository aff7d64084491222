"""Test that each corpus pipeline stage passes its output to the next stage."""

from __future__ import annotations

import zlib

import numpy as np

import corpus_pipeline
from tests.llm.corpus import documents, mutate_text, generate_text
from voltwarden.llm.packing import assemble_sequences
from voltwarden.llm.queries import TRAINING_PACKING_SETTINGS, read_table

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_drops_expected_documents(spark, rng, tmp_path):
    clean = [generate_text(rng, 100) for _ in range(200)]
    low_quality = [None, "too short", " | ".join(generate_text(rng, 100).split())]
    # Synthetic toxic text.
    toxic = [
        f"{generate_text(rng, 80)} you worthless idiot, you scum" for _ in range(20)
    ]
    duplicates = [clean[0], mutate_text(rng, clean[1], 1)]
    docs = documents(spark, [*clean, *duplicates, *toxic, *low_quality]).selectExpr(
        "*", "0 AS score", "1 AS kept", "2 AS length"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id > 201)) for doc_id in range(0, 222, 2)]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    pieces = corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")
    for (name, _), expected_count in zip(corpus_pipeline.STAGES, (222, 202, 200)):
        stage_df = read_table(spark, f"{tmp_path}/out", name)
        assert sorted(stage_df.collect()) == sorted(
            docs.filter(f"doc_id < {expected_count}").collect()
        )
        assert stage_df.dtypes == docs.dtypes
    assert sorted(piece.doc_id for piece in pieces.collect()) == list(range(200))


def test_packing_preserves_token_ids(spark, rng, library_ids, tmp_path):
    texts = [None, generate_text(rng, 30), generate_text(rng, 3_000)]
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, texts), str(tmp_path)
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces.collect())
    ids_by_doc = [{} for _ in texts]
    for sequence in assemble_sequences(
        pieces, TRAINING_PACKING_SETTINGS, pad_id=0
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for piece in sequence.pieces:
            ids_by_doc[piece.doc_id].update(
                enumerate(ids[piece.offset : piece.offset + piece.length], piece.start)
            )
    assert ids_by_doc == [dict(enumerate([*library_ids(text), 2])) for text in texts]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
