"""Small test corpora with edge-case rows. All text is synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from laneledger.operators.tables import create_literal_df

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "row",
        "data",
        "ids",
        "tokens",
        "spans",
        "kept",
        "digest",
        "locator",
        "content",
    ),
    *(
        "start",
        "length",
        "draw",
        "rank",
        "position",
        "n_words",
        "group_size",
        "payload",
    ),
    *("_salt", "_metadata", "c1", "a.b"),
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tar", "ven", "dé", "or", "ish")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic text that passes the quality rules and rarely repeats a phrase."""
    rng = Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if n in positions else original
        for n, original in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> Rows:
    """Build rows covering text and ID edge cases.

    Includes nulls, blanks, special characters, long texts, ties, duplicate texts, and null and
    duplicate IDs.
    """
    base_text = generate_prose(1, 200)
    shared_passage = generate_prose(2, 60)
    texts = [
        *(None, "", " \t\n\v\f\r ", "12345 !!!", "one", "One", "a b c d e f"),
        "Don't  we'll I'M 1234 ΟΔΥΣΣΕΥΣ İstanbul e\u0301 Straße \U0001f600\U0001f600 中文 \x00\x1c.",
        "x\u00a0 \u2003y \u3000\n z \u0085 <|endoftext|>a <|startoftext|> <|ENDOFTEXT|> </w> '''s",
        *(
            base_text,
            base_text,
            base_text.replace(" ", " \n", 3),
            base_text.upper(),
            replace_words(base_text, 100),
        ),
        f"{generate_prose(3, 70)} {shared_passage} {generate_prose(4, 70)}",
        f"{generate_prose(5, 70)}é{shared_passage}è{generate_prose(6, 70)}",
        f"{generate_prose(7, 70)}©{shared_passage}é{generate_prose(8, 70)}",
        "\n".join(["the same line again", "", " ", "the same line again\r"] * 4),
        "buy$$$ now### " * 30,
        generate_prose(9, 15_000) + f" {shared_passage}",
        "z" * 5_000,
    ]
    duplicates = [
        (9, base_text),
        (30, generate_prose(10, 40)),
        (30, generate_prose(11, 40)),
        (-5, generate_prose(12, 40)),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (None, generate_prose(12, 40)),
        (None, None),
        (1 << 40, shared_passage),
    ]


def write_corpus(output_dir: Path, rows: Rows) -> str:
    """Write ``documents`` and ``pages`` tables, adding null metadata and conflicting columns."""
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())

    def cycle_values(*values: str | None) -> pa.Array:
        return pa.array(
            [values[n % len(values)] for n in range(len(rows))], pa.string()
        )

    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, cycle_values("extra", None))
    metadata = {
        "lang": cycle_values("xx", None, "yy"),
        "source": cycle_values("web", None),
        "n_chars": ids,
    }
    documents = pa.table({"doc_id": ids, "text": texts, **metadata, **extra_columns})
    urls = cycle_values("http://example.com/a b\r\nWARC-Type: é", None, "")
    pages = pa.table({"page_id": ids, "url": urls, "html": texts, **extra_columns})
    pq.write_table(documents, output_dir / "documents.parquet")
    pq.write_table(pages, output_dir / "pages.parquet")
    return str(output_dir)


def read_rows(data_dir: str) -> Rows:
    """Read document IDs and texts, replacing null texts with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return [(row["doc_id"], row["text"] or "") for row in table.to_pylist()]


def id_order(key: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs first."""
    return key is not None, key or 0


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_literal_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )
