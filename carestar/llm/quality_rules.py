"""Quality rules kept as a ledger: one failure bit per rule and document.

Every rule is evaluated once. The ledger stores the measurements and a bitmask
of the failed rules, so a policy, which is a named and versioned set of rules,
is applied later with one bitwise AND, and the effect of dropping or adding a
rule is counted without reading any text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"

# Names and conditions of the rules; a rule's position is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules: a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE_POLICY = Policy("base-1", ("few_words", "repeated_windows"))
PROSE_POLICY = Policy("prose-1", tuple(RULES))


def _without(text: str, characters: str) -> str:
    return f"length({text}) - length(translate({text}, '{characters}', ''))"


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``quality`` of measurements to every row; other columns stay untouched.

    3-word windows are sorted by their full 64-bit hash and position, so equal ones
    are neighbours. Work per document is n log n. A null text has no words and
    measures zero throughout.
    """
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"),
                            F.coalesce(documents[text], F.lit("")).alias("text"))
    words = rows.withColumn("words", F.expr(f"filter(split(text, r'{WHITE}'), w -> w <> '')"))
    windows = words.select(
        "row", "text", F.size("words").alias("n_words"),
        F.expr("slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))),"
               " 1, greatest(size(words) - 2, 0))").alias("windows"))
    ordered = windows.withColumn("ordered", F.expr("sort_array(transform(windows, (h, i) -> struct(h as h, i as i)))"))
    repeated = ordered.withColumn("repeated", F.expr(
        "sort_array(transform(filter(ordered, (x, i) -> coalesce(x.h = get(ordered, i + 1).h, false)"
        " or coalesce(x.h = get(ordered, i - 1).h, false)), x -> x.i))"))
    lines = repeated.withColumn("lines", F.expr(
        r"filter(split(text, '\n'), l -> trim(BOTH ' \t\u000B\u000C\r' FROM l) <> '')"))
    # Exploded, so that a filter on the measurements reads them instead of repeating the expressions.
    return lines.select("row.*", F.explode(F.array(F.struct(
        F.col("n_words").cast("long").alias("n_words"),
        F.expr(r"length(translate(text, ' \t\n\u000B\u000C\r', ''))").cast("long").alias("word_chars"),
        F.expr(_without("text", "#*$%&|<>")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr("size(lines) - size(array_distinct(lines))").cast("long").alias("n_dup_lines"),
        F.expr("aggregate(transform(repeated, (p, i) -> least(3, coalesce(get(repeated, i + 1) - p, 3))),"
               " 0L, (a, x) -> a + x)").alias("n_repeat_words")))).alias("quality"))


def failures(quality: str = "quality") -> Column:
    """The bitmask of failed rules of a measured row."""
    bits = []
    for bit, condition in enumerate(RULES.values()):
        for name in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"):
            condition = condition.replace(name, f"{quality}.{name}")
        bits.append(f"if({condition}, {1 << bit}L, 0L)")
    return F.expr(" | ".join(bits))


def ledger(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, its measurements and ``failures``, the bits of the failed rules."""
    measured = measure(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    return measured.select("doc_id", "quality.*", failures().alias("failures"))


def passes(policy: Policy, failed: Column | None = None) -> Column:
    """Whether a ledger row passes a policy."""
    return (F.col("failures") if failed is None else failed).bitwiseAND(policy.mask) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does to a ledger.

    Returns per rule the documents that fail it (``n_failed``) and those that
    fail no other rule of the policy (``n_only``): the ones a policy without it
    would keep. One aggregation over the bitmasks, whatever the number of rules.
    """
    hit = F.col("failures").bitwiseAND(policy.mask)
    counted = rows.groupBy(hit.alias("hit")).agg(F.count("*").alias("n"))
    bits = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                               for r in policy.rules])).alias("b")
    return (counted.select("hit", "n", bits).groupBy(F.col("b.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("hit").bitwiseAND(F.col("b.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("hit") == F.col("b.bit"), F.col("n"))), F.lit(0)).alias("n_only")))


def keep_good(documents: DataFrame, policy: Policy = PROSE_POLICY, text: str = "text") -> DataFrame:
    """The documents that pass a policy, with their columns as they came."""
    whole = documents.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    return measure(whole).where(passes(policy, failures())).select("document.*")
