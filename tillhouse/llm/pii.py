"""Finding personal data by its format and by the words around it, with built-in functions only.

The seeds are well-formed e-mail addresses, IP addresses, card numbers and phone numbers, and values
that a label such as ``password:`` announces. The words beside a seed make patterns such as
``call on _``. Patterns and the values that fill them form a graph, which is scored in turns: a
pattern by the share of its values that are known, and an unknown value by its best pattern. Values
accepted in one turn vouch for more patterns in the next (Agichtein and Gravano, "Snowball", 2000).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    first,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tillhouse.llm.corpus import (
    broadcast_if_small,
    checkpoint,
    deduplicate_by_id,
    select_document_texts,
    sanitized_text,
)
from tillhouse.llm.expressions import code_points, slice_code_points, let, matches, scan
from tillhouse.operators.joins import join_summary


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


# Each kind's pattern and the test that a match must pass. Possessive repeats and the checks for
# the start of a run change no match; they keep long runs from taking quadratic time or the stack.
FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}

# What could be an identifier: groups of digits, or a token that has a digit or an at sign.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}])(?:\(?[0-9]++(?:[ ().-]{1,2}[0-9]++){1,8}+(?![\p{L}\p{N}])"
    r"|(?=[A-Za-z._/+-]{0,64}+[0-9@])[A-Za-z0-9]++(?:[._@/+-][A-Za-z0-9]++)*+)"
)
MIN_CANDIDATE_LENGTH = 6
CONTEXT_CHARACTERS = 64

# Kinds that have no fixed format, and the labels that announce them before a colon or equals sign.
LABEL_PATTERNS = {
    "account": "iban|account[ _-]?(?:no|number)",
    "government_id": "ssn|tax[ _-]?id|(?:passport|social[ _-]security)[ _-]?(?:no|number)",
    "secret": "(?:access|api|private|secret)[ _-]?key|passwd|password|secret|token",
}
LABEL_PREFIX_TEMPLATE = r"""(?i)(?<![a-z])(?:{})[."']?[ \t]*+[:=][ \t]*+["']?\z"""

# A shorter labelled value, such as the password 123456, may be an ordinary number elsewhere.
MIN_LABELLED_SEED_LENGTH = 11

# How many words before and after a value each of its patterns takes.
PATTERN_SHAPES = ((1, 0), (2, 0), (1, 1), (0, 2))

# Every pattern is charged this many unknown values, so that a lucky few do not make it trusted.
CONFIDENCE_SMOOTHING = 3


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    turns: int = 4,
    min_confidence: float = 0.6,
) -> DataFrame:
    """The ``doc_id`` and ``spans`` of every document.

    A span has a ``start`` and exclusive ``stop`` in code points, a ``kind`` and a ``confidence``.
    Matches of ``FORMATS`` have confidence 1, and those of different kinds may overlap. So has a
    candidate behind one of the ``LABELS``, which is a seed as well unless it is short. A value
    found by patterns is marked wherever it is a candidate outside such a match, as ``likely_``
    and its kind. ``seeds`` adds known identifiers, as ``value`` and ``kind``, of any kind.

    Spans are sorted by start, and of two equally likely kinds the later name wins. A null or empty
    text has no spans; long texts are read whole. Rows without an id are left out and rows that
    share one count once. Copies of a text do not strengthen a pattern, since each value counts
    once. Other columns are ignored; an empty table gives an empty result.
    """
    texts = select_document_texts(documents)
    found = _find_spans(texts, seeds, turns, min_confidence)
    every = texts.select("doc_id").join(found, "doc_id", "left")
    return every.withColumn("spans", coalesce("spans", array()))


def redact_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    turns: int = 4,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Replace each span of :func:`find_personal_data` by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mark, that of the first. All other texts, null ones included, and
    all other columns stay as they are.
    """
    documents = deduplicate_by_id(documents)
    texts = documents.select("doc_id", sanitized_text())
    found = checkpoint(_find_spans(texts, seeds, turns, min_confidence))
    ids = broadcast_if_small(found.select("doc_id"))
    rows = documents.select("doc_id", struct("*").alias("row"))
    text = let(
        code_points(make_valid_utf8("row.text")),
        lambda t: _redact_spans(t, col("spans")),
    )
    changed = rows.join(ids, "doc_id", "left_semi").join(found, "doc_id")
    changed = changed.select(inline(array(col("row").withField("text", text))))
    return rows.join(ids, "doc_id", "left_anti").select("row.*").unionByName(changed)


def bootstrap(
    edges: DataFrame, seeds: DataFrame, turns: int, min_confidence: float
) -> DataFrame:
    """Spread from ``seeds`` over the distinct ``edges`` between a ``pattern`` and a ``value``.

    Returns the ``kind`` and ``confidence`` of every seed and accepted value. Only seeds have 1.
    """
    sizes = edges.groupBy("pattern").agg(count("*").alias("size"))
    hopeful = sizes.filter(
        col("size") / (col("size") + CONFIDENCE_SMOOTHING) >= min_confidence
    )
    edges = checkpoint(join_summary(edges, hopeful, ["pattern"]))
    known = _select_best_kind(seeds.withColumn("confidence", lit(1.0)))
    # Decimals add up alike in any order, so partitioning cannot tip a pattern over the limit.
    support = F.sum(col("confidence").cast("decimal(18,6)")).cast("double")
    total = known.agg(support).first()
    for _ in range(turns):
        patterns = (
            edges.join(known, "value")
            .groupBy("pattern", "kind")
            .agg((support / (first("size") + CONFIDENCE_SMOOTHING)).alias("confidence"))
            .filter(col("confidence") >= min_confidence)
        )
        known = _select_best_kind(
            known.unionByName(edges.join(patterns, "pattern").select(*known.columns))
        )
        before, total = total, known.agg(support).first()
        if total == before:
            break
    return known


def _select_best_kind(claims: DataFrame) -> DataFrame:
    best = claims.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return checkpoint(best.select("value", "best.kind", "best.confidence"))


def _find_spans(
    texts: DataFrame, seeds: DataFrame | None, turns: int, least: float
) -> DataFrame:
    """The ``spans`` of the documents that have any."""
    found = let(
        col("text"), lambda text: _add_context_patterns(text, _extract_mentions(text))
    )
    possible = texts.filter(col("text").rlike("[0-9@]"))
    mentions = checkpoint(possible.select("doc_id", inline(found)))
    certain = mentions.filter(col("kind").isNotNull())
    distinctive = col("kind").isin(*FORMATS) | (
        length("value") >= MIN_LABELLED_SEED_LENGTH
    )
    known = certain.filter(distinctive).select("value", "kind")
    if seeds is not None:
        known = known.unionByName(seeds.select("value", "kind").dropna())
    edges = mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    known = bootstrap(edges, known, turns, least)

    inferred = (col("confidence") < 1) | col("kind").isin(*FORMATS)
    kind = when(inferred, concat(lit("likely_"), "kind"))
    learned = mentions.filter(col("kind").isNull()).drop("kind").join(known, "value")
    learned = learned.withColumn("kind", coalesce(kind, "kind"))
    spans = certain.withColumn("confidence", lit(1.0)).unionByName(learned)
    span = struct("start", "stop", "kind", "confidence")
    return spans.groupBy("doc_id").agg(sort_array(collect_list(span)).alias("spans"))


def _extract_mentions(text: Column) -> Column:
    """All formatted matches, and with a null ``kind`` the candidates that overlap none of them."""

    def of_kind(
        kind: str | None, pattern: str, passes: Callable[[Column], Column]
    ) -> Column:
        valid = F.filter(matches(text, pattern), lambda match: passes(match["value"]))
        return transform(
            valid, lambda match: match.withField("kind", lit(kind).cast("string"))
        )

    def unshadowed(ordered: Column, reach: Column) -> Column:
        def stays(mention: Column, i: Column) -> Column:
            following = coalesce(get(ordered, i + 1)["start"], mention["stop"])
            apart = (reach[i] <= mention["start"]) & (mention["stop"] <= following)
            return mention["kind"].isNotNull() | apart

        return F.filter(ordered, stays)

    formatted = (of_kind(kind, *rule) for kind, rule in FORMATS.items())
    candidates = of_kind(
        None, CANDIDATE_PATTERN, lambda value: length(value) >= MIN_CANDIDATE_LENGTH
    )
    return let(
        sort_array(concat(*formatted, candidates)),
        lambda ordered: let(
            scan(ordered["stop"], greatest), lambda reach: unshadowed(ordered, reach)
        ),
    )


def _add_context_patterns(text: Column, mentions: Column) -> Column:
    """Add to each mention its ``patterns``, in lower case and with every number as 0.

    A candidate behind a label also gets the ``kind`` that the label announces.
    """

    def announced(before: Column) -> Column:
        fits = {
            kind: before.rlike(LABEL_PREFIX_TEMPLATE.format(labels))
            for kind, labels in LABEL_PATTERNS.items()
        }
        return coalesce(*(when(fit, kind) for kind, fit in fits.items()))

    def words(points: Column, start: Column) -> Column:
        near = lower(slice_code_points(points, start, start + CONTEXT_CHARACTERS))
        return regexp_extract_all(regexp_replace(near, "[0-9]+", "0"), lit(r"\S+"), 0)

    def patterns(sides: Column) -> Column:
        def pattern(before: int, after: int) -> Column:
            left = F.slice(sides[0], -before, before) if before else array()
            parts = concat(left, array(lit("_")), F.slice(sides[1], 1, after))
            return when(size(parts) == before + 1 + after, array_join(parts, " "))

        return array_compact(array(*(pattern(*shape) for shape in PATTERN_SHAPES)))

    def described(points: Column, mention: Column) -> Column:
        starts = (mention["start"] - CONTEXT_CHARACTERS, mention["stop"])
        sides = array(*(words(points, start) for start in starts))
        label = let(slice_code_points(points, starts[0], mention["start"]), announced)
        labelled = mention.withField("kind", coalesce(mention["kind"], label))
        return labelled.withField("patterns", let(sides, patterns))

    return let(
        code_points(text), lambda p: transform(mentions, lambda m: described(p, m))
    )


def _redact_spans(points: Column, spans: Column) -> Column:
    def spliced(reach: Column) -> Column:
        def marked(span: Column, i: Column) -> Column:
            mark = concat(lit("["), upper(span["kind"]), lit("]"))
            before = slice_code_points(points, reach[i], span["start"])
            return when(reach[i] <= span["start"], concat(before, mark))

        rest = slice_code_points(
            points, element_at(reach, -1), (length(points) / 4).cast("int")
        )
        return concat(array_join(transform(spans, marked), ""), rest)

    return let(scan(spans["stop"], greatest), spliced)
