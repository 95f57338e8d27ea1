"""Validate new rows against every declared constraint in a single aggregation.

Parquet does not enforce constraints, so loads, refreshes and restores call
:func:`enforce_constraints` before publishing.

Each constraint is expressed as a limit on how often a value may occur. Rows emit check values, each
with an occurrence limit (``allowance``). A value is a violation if it exceeds its highest limit:

* a unique key has a limit of one;
* a foreign key has a limit of zero, unless a matching parent row makes it unlimited;
* the key of a row that fails a not-null or domain check has a limit of zero.

Counts are partially aggregated, so hot keys are reduced before the shuffle. Existing rows are first
filtered to the keys of the new rows, so a small change does not shuffle the whole table.
"""

from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.errors import ConstraintViolation
from tillhouse.model.table import ID, Table
from tillhouse.operators.groups import union_all
from tillhouse.operators.joins import semi_join
from tillhouse.storage.store import Transaction

# Occurrence limits as SQL literals. Keys of existing rows are counted but do not affect the limit.
NEVER = "0L"
ONCE = "1L"
ANY_NUMBER = f"{2**63 - 1}L"
NO_SAY = "bigint(NULL)"

# A check value is encoded as up to three ids, plus one string for any remaining columns.
ID_SLOTS = ("id1", "id2", "id3")

# Prefiltering existing rows costs a join, worthwhile once they outnumber new rows by this factor.
NARROWING_RATIO = 4

# Returns the existing rows of a table, or None if there are none.
ExistingRowsReader = Callable[[Table], DataFrame | None]


class Constraint(NamedTuple):
    """A declared constraint. For row-level checks, ``broken_when`` is the SQL failure predicate."""

    table: Table
    kind: str
    columns: tuple[str, ...]
    broken_when: str | None = None
    parent: Table | None = None


def iter_constraints(table: Table) -> Iterator[Constraint]:
    """Yield the constraints on ``table``, except surrogate uniqueness, which the store ensures."""
    for column in table.required:
        yield Constraint(table, "not_null", (column,), broken_when=f"{column} IS NULL")
    for column, predicate in table.domains.items():
        yield Constraint(table, "domain", (column,), broken_when=f"NOT ({predicate})")
    for columns in (table.key, *table.also_unique):
        yield Constraint(table, "unique", columns)
    for fk in table.foreign_keys:
        yield Constraint(table, "foreign_key", fk.columns, parent=fk.parent)


def violations(
    new_rows: Mapping[Table, DataFrame],
    read_existing: ExistingRowsReader,
    unfiltered_tables: Container[Table] = (),
) -> DataFrame:
    """Return one row per constraint that adding ``new_rows`` to the existing rows would violate.

    The columns are ``table_name``, ``constraint``, ``columns``, ``violations`` (the number of
    violating keys) and one such key as an ``example``. A row with several invalid values counts
    once for each. Violations involving only existing rows are not reported. ``unfiltered_tables``
    lists the tables whose existing rows are not worth prefiltering; it affects only the query plan.
    """
    rules = [rule for table in new_rows for rule in iter_constraints(table)]
    rule_ids = {rule: rule_id for rule_id, rule in enumerate(rules)}
    tables = dict.fromkeys([*new_rows, *(rule.parent for rule in rules if rule.parent)])
    table_values = (
        _build_check_values(
            table, new_rows, read_existing(table), rule_ids, table in unfiltered_tables
        )
        for table in tables
    )
    check_values = union_all(chain.from_iterable(table_values))
    rule_names = [
        f"'{rule.table.name}|{rule.kind}|{', '.join(rule.columns)}'" for rule in rules
    ]
    example_sql = (
        f"concat_ws(', ', text, {', '.join(f'string({slot})' for slot in ID_SLOTS)})"
    )
    return (
        check_values.filter("bits > 0")
        .groupBy("rule", "text", *ID_SLOTS)
        .agg(
            expr("count(*) > max(allowance) AS at_fault"), expr("bit_or(bits) AS bits")
        )
        .filter("at_fault")
        .withColumn("bit", expr("explode(sequence(0, length(bin(bits)) - 1))"))
        .filter("getbit(bits, bit) = 1")
        .groupBy(
            expr(f"split(array({', '.join(rule_names)})[rule + bit], '[|]') AS name")
        )
        .agg(expr("count(*) AS violations"), expr(f"min({example_sql}) AS example"))
        .selectExpr("name[0]", "name[1]", "name[2]", "violations", "example")
        .toDF("table_name", "constraint", "columns", "violations", "example")
    )


def require_valid(
    new_rows: Mapping[Table, DataFrame],
    read_existing: ExistingRowsReader,
    unfiltered_tables: Container[Table] = (),
) -> None:
    """Raise ``ConstraintViolation`` if :func:`violations` returns any rows."""
    violation_rows = (
        violations(new_rows, read_existing, unfiltered_tables).collect()
        if new_rows
        else []
    )
    if violation_rows:
        raise ConstraintViolation(violation_rows)


def enforce_constraints(
    txn: Transaction, only: Mapping[Table, Column] | None = None
) -> None:
    """Validate every row written by ``txn``. A violation raises, so none of them are published.

    ``only`` maps tables to predicates selecting the existing rows relevant to the new ones.
    """

    def read_existing(table: Table) -> DataFrame | None:
        df = txn.old_rows(table)
        return (
            df.filter(only[table]) if df is not None and table in (only or ()) else df
        )

    new_rows = {table: txn.new_rows(table) for table in txn.written_tables()}
    lookup_counts = Counter()
    for table in new_rows:
        for lookup_table in (table, *(fk.parent for fk in table.foreign_keys)):
            lookup_counts[lookup_table] += txn.new_row_count(table)
    unfiltered_tables = [
        t
        for t in lookup_counts
        if txn.before.listing(t).rows < NARROWING_RATIO * lookup_counts[t]
    ]
    require_valid(new_rows, read_existing, unfiltered_tables)


def _build_check_values(
    table: Table,
    new_rows: Mapping[Table, DataFrame],
    existing_df: DataFrame | None,
    rule_ids: Mapping[Constraint, int],
    skip_prefilter: bool,
) -> Iterator[DataFrame]:
    """Yield the check values for the new and existing rows of one table."""
    table_rules = [rule for rule in rule_ids if rule.table is table]
    unique_rules = [rule for rule in table_rules if rule.kind == "unique"]

    def build_exprs(rules: Iterable[Constraint], limit: str) -> list[str]:
        return [
            _check_value_sql(rule_ids[rule], table, rule.columns, limit)
            for rule in rules
        ]

    referencing_rules = [rule for rule in rule_ids if rule.parent is table]
    parent_exprs = build_exprs(referencing_rules, ANY_NUMBER)
    if table in new_rows:
        child_exprs = build_exprs((rule for rule in table_rules if rule.parent), NEVER)
        row_rules = [rule for rule in table_rules if rule.broken_when]
        bitmask = " + ".join(
            f"IF({r.broken_when}, {1 << bit}L, 0L)" for bit, r in enumerate(row_rules)
        )
        row_expr = _check_value_sql(
            rule_ids[row_rules[0]], table, table.key, NEVER, bitmask
        )
        yield _explode_check_values(
            new_rows[table],
            [row_expr, *build_exprs(unique_rules, ONCE), *child_exprs, *parent_exprs],
        )
    if existing_df is not None and skip_prefilter:
        yield _explode_check_values(
            existing_df, [*build_exprs(unique_rules, NO_SAY), *parent_exprs]
        )
    elif existing_df is not None:
        for rule in unique_rules:
            conflicting_df = existing_df.join(
                new_rows[table], list(rule.columns), "left_semi"
            )
            yield _explode_check_values(conflicting_df, build_exprs([rule], NO_SAY))
        for rule in referencing_rules:
            referenced_df = semi_join(existing_df, new_rows[rule.table], rule.columns)
            yield _explode_check_values(referenced_df, build_exprs([rule], ANY_NUMBER))


def _check_value_sql(
    rule_id: int, table: Table, columns: Sequence[str], limit: str, bitmask: str = "1L"
) -> str:
    """Build the SQL struct for one check value. Bit n of ``bitmask`` denotes ``rule_id`` + n."""
    id_cols = [column for column in columns if table.types[column] == ID][
        : len(ID_SLOTS)
    ]
    text_exprs = [
        f"string({column})" for column in columns if column not in id_cols
    ] or ["string(NULL)"]
    fields = {
        "rule": rule_id,
        "text": (
            text_exprs[0]
            if len(text_exprs) == 1
            else f"to_json(array({', '.join(text_exprs)}))"
        ),
        **dict.fromkeys(ID_SLOTS, "bigint(NULL)"),
        **dict(zip(ID_SLOTS, id_cols)),
        "allowance": limit,
        "bits": bitmask,
    }
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _explode_check_values(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"inline(array({', '.join(exprs)}))")
