"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tillhouse.llm.tokenizing import END_ID

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "words row count group kept spans ids start shard size at seed content matches".split()


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of three to seven letters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return [
        "".join(chr(97 + n // 26**i % 26) for i in range(3 + n % 5)) for n in word_ids
    ]


# The text that operators should use for each doc_id in ``make_edge_case_documents``.
EDGE_CASE_TEXTS = {
    -(2**63): " ".join(random_words(1, 80)),
    -1: None,
    0: "",
    1: " \t\r\n\x0b\x0c ",
    2: "one",
    3: "ONE",
    4: "\ufeffnaïve\u00a0İstanbul 😀\x1c\x00 日本語\u2003end  \n\n <|endoftext|> it's",
    5: " ".join(random_words(2, 60_000)),
    6: "x" * 20_000,
    7: " ".join(random_words(3, 70)),
    8: "zz " + " ".join(random_words(4, 70)),
    9: "again " * 300,
    2**63 - 1: " ".join(random_words(1, 80)),
}


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``{doc_id: text}`` or ``(doc_id, text[, lang[, source]])`` rows."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.withColumn("n_chars", F.length("text").cast("bigint")).coalesce(3).cache()


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` plus a duplicate row, duplicate ID, nulls and column conflicts."""
    extra_rows = [
        (7, EDGE_CASE_TEXTS[7]),
        (8, "a lesser text"),
        (None, None, None, None),
        (None, "no id"),
    ]
    df = documents(spark, [*EDGE_CASE_TEXTS.items(), *extra_rows])
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    path: str, texts: Mapping[int, str | None]
) -> dict[int, list[int]]:
    """Encode each full text directly with the tokenizer and append ``END_ID``."""
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, END_ID] for doc_id, encoding in zip(texts, encodings)
    }
