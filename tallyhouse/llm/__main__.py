"""Command-line interface that applies one operator to Parquet files and writes its full output to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.llm import bpe, chat, packing, quality
from tallyhouse.llm.exact_dedup import drop_exact_copies
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.llm.substring_dedup import drop_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.session import build_session


def _grade(docs: DataFrame, args: Namespace) -> DataFrame:
    """Grade all documents with a model trained on a table of doc_id and grade."""
    model = quality.fit_quality_model(
        docs, docs.sparkSession.read.parquet(args.ratings)
    )
    return quality.grade_documents(docs, model, min_grade=args.min_grade)


def _scan_licenses(docs: DataFrame, _: Namespace) -> DataFrame:
    """Detect licence notices and tags, and score how openly each document is licensed."""
    return scan_licenses(docs)


def _dedup_exact(docs: DataFrame, _: Namespace) -> DataFrame:
    """Remove exact duplicates, keeping one row per distinct text."""
    return drop_exact_copies(docs)


def _dedup_near(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove near duplicates, keeping one document per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(args.words, args.threshold))


def _dedup_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate long passages, keeping each only in its first document."""
    return drop_repeated_passages(docs, min_words=args.words)


def _dedup_substrings(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every occurrence of each long substring that appears more than once."""
    return remove_repeated_bytes(docs, min_bytes=args.bytes).drop("text")


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode text as token ids."""
    return bpe.encode(docs, args.tokenizer).drop("text")


def _decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Decode token ids to text."""
    return bpe.decode(encoded, args.tokenizer).drop("ids")


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces_df = packing.split_into_pieces(
        docs, args.tokenizer, end_id=args.end_id, capacity=args.capacity
    )
    return packing.assemble_sequences(
        packing.assign_pieces_to_sequences(pieces_df, capacity=args.capacity)
    )


def _format_chats(messages: DataFrame, args: Namespace) -> DataFrame:
    """Format conversations from the top-ranked branches of reply trees, or from a flat log of turns."""
    trees_df = (
        messages
        if "parent_id" in messages.columns
        else chat.turns_to_messages(messages)
    )
    return chat.format_conversations(trees_df, branches=args.branches)


def _find_neighbours(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find the top-k vectors by inner product for each query."""
    return VectorIndex.build(vectors).search(
        vectors.sparkSession.read.parquet(args.queries), k=args.k
    )


# Command name -> (handler, options). Each option maps to its default, or to its type if it is required.
_COMMANDS = {
    "grade": (_grade, {"--ratings": str, "--min-grade": float}),
    "scan-licenses": (_scan_licenses, {}),
    "drop-copies": (_dedup_exact, {}),
    "drop-near-copies": (_dedup_near, {"--words": 5, "--threshold": 0.8}),
    "drop-passages": (_dedup_passages, {"--words": 50}),
    "drop-bytes": (_dedup_substrings, {"--bytes": 200}),
    "encode": (_encode, {"--tokenizer": str}),
    "decode": (_decode, {"--tokenizer": str}),
    "pack": (_pack, {"--tokenizer": str, "--end-id": int, "--capacity": 1024}),
    "format-chats": (_format_chats, {"--branches": 1}),
    "neighbours": (_find_neighbours, {"--queries": str, "--k": 20}),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = ArgumentParser(
        prog="tallyhouse.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("source", help="the Parquet files to read")
        subparser.add_argument("out", help="the new folder to write")
        for flag, default in options.items():
            if isinstance(default, type):
                subparser.add_argument(flag, type=default, required=True)
            else:
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
    args = parser.parse_args(argv)
    args.command(build_session().read.parquet(args.source), args).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
