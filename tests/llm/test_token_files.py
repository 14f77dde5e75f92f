"""Test that documents are recovered from flat token files regardless of block boundaries."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit, regexp_extract

from tests.llm.texts import CONFLICTING_COLUMNS
from tests.support import sorted_rows
from tillroll.llm import token_files
from tillroll.llm.token_files import document_lengths, list_token_files

SEPARATOR = 0x0102
LENGTHS = {
    "long one": [6, 0, 0, 100, 5, 7],
    "open": [0, 13, 8],
    "lone": [0],
    "empty": [],
}


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_document_lengths_round_trip(spark, tmp_path, monkeypatch, dtype, block_tokens):
    monkeypatch.setattr(token_files, "_BLOCKS_PER_STRETCH", 3)
    expected = []
    for name, lengths in LENGTHS.items():
        # Adjacent tokens with this ID contain the separator's bytes across their boundary.
        token_ids = [
            token for length in lengths for token in [0x0201] * length + [SEPARATOR]
        ]
        content = np.array(token_ids, dtype).tobytes()
        (tmp_path / f"{name}.bin").write_bytes(
            content[:-1] if name == "open" else content
        )
        offsets = accumulate((length + 1 for length in lengths), initial=0)
        for ordinal, (length, offset) in enumerate(zip(lengths, offsets)):
            expected.append(
                (name, ordinal, offset, length, (name, ordinal) != ("open", 2))
            )
    (tmp_path / "notes.txt").write_text("not tokens")

    files_df = list_token_files(spark, str(tmp_path))
    dirty_df = files_df.union(files_df).union(
        spark.sql("VALUES (NULL, 8L), ('file:/nowhere', NULL)")
    )
    dirty_df = dirty_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(0)))
    lengths_df = document_lengths(dirty_df, SEPARATOR, dtype, block_tokens)
    result_df = lengths_df.withColumn(
        "path", regexp_extract("path", r"([^/]+)\.bin", 1)
    )
    assert sorted_rows(result_df) == sorted_rows(expected)
