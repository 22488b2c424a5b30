import pytest

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.queries import BYTE_TOKENIZER
from tallyhouse.llm.tokens import tokenizer_path
from tests.helpers import rows
from tests.llm import corpora


def test_commands_chain_through_parquet_directories(spark, tmp_path):
    raw_dir, deduped_dir, encoded_dir, decoded_dir, packed_dir = (
        f"{tmp_path}/{i}" for i in range(5)
    )
    tokenizer_args = ["--tokenizer", tokenizer_path(BYTE_TOKENIZER)]
    corpora.table(spark, [(1, "one two"), (2, "one two"), (3, "three")]).write.parquet(
        raw_dir
    )

    main(["drop-copies", raw_dir, deduped_dir])
    main(["encode", deduped_dir, encoded_dir, *tokenizer_args])
    main(["decode", encoded_dir, decoded_dir, *tokenizer_args])
    main(
        [
            "pack",
            deduped_dir,
            packed_dir,
            *tokenizer_args,
            "--end-id",
            "2",
            "--capacity",
            "5",
        ]
    )

    assert rows(spark.read.parquet(decoded_dir)) == [(2, "one two"), (3, "three")]
    assert rows(spark.read.parquet(packed_dir).select("doc_ids", "offsets")) == [
        ([2, 3], [0, 3])
    ]


def test_reports_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        main(["pack", "in", "out"])
    assert "--tokenizer, --end-id" in capsys.readouterr().err
