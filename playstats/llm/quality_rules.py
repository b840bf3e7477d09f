"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one ``failures`` bit mask; a policy is a versioned set of rules, so
applying another policy, or asking what each rule costs, is bit arithmetic on
the ledger and never reads a text again.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All expressions are Spark SQL. Windows of three
words are compared through 64-bit hashes within one document, so no text is
shuffled and very long documents cost n log n.

Defined results: a null or empty text has no words, measures 0 everywhere and
fails ``too_few_words``; repeated rows are judged separately; an empty table
gives an empty ledger; other columns of the input are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm.rows import whole_row


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over the measurements that is true for a failing document."""

    name: str
    fails_when: str


# A rule's place is its bit in ``failures``. Ledgers are stored, so only append.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 5 * word_chars"),
    Rule("repeated_lines", "100 * n_dup_lines > 70 * n_lines"),
    Rule("long_words", "word_chars > 60 * n_words"),
)

BASE_RULES = ("too_few_words", "repeated_words")

# A published policy never changes; a new rule set gets the next version.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "symbols", "repeated_lines", "long_words"),
}
CURRENT_POLICY = 2

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SPACE = r"\\x20\\x09-\\x0D"
_WORDS = f"filter(split(text, '[{_SPACE}]+'), w -> w <> '')"
_LINES = f"filter(split(text, '\\n'), line -> line rlike '[^{_SPACE}]')"
_WINDOWS = """
    if(size(words) < 3, cast(array() as array<bigint>),
       transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))
"""
# Windows sorted by hash, then place: equal windows are neighbours. `transform(array(x), v -> ...)[0]`
# names x inside the expression, so it is computed once per document.
_REPEATED_PLACES = """
    transform(
      array(sort_array(transform(windows, (hash, place) -> struct(hash, place)))),
      s -> sort_array(transform(
        filter(
          transform(s, (x, k) -> struct(
            x.place as place,
            (k > 0 and s[greatest(k - 1, 0)].hash = x.hash)
              or (k + 1 < size(s) and s[least(k + 1, size(s) - 1)].hash = x.hash) as repeated)),
          x -> x.repeated),
        x -> x.place))
    )[0]
"""
# A window covers three words; a later window adds only the words the one before did not cover.
_COVERED_WORDS = f"""
    if(size(array_distinct(windows)) = size(windows), 0L,
       transform(array({_REPEATED_PLACES}),
         p -> aggregate(
           transform(p, (place, k) -> if(k = 0, 3, least(3, place - p[greatest(k - 1, 0)]))),
           0L, (total, n) -> total + n))[0])
"""


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``MEASUREMENTS`` (bigint) of every row of ``docs``.

    ``word_chars`` counts the characters in words, ``n_symbols`` the characters
    ``# * $ % & | < >``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words inside three-word windows
    that occur at least twice in the text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.select(
        "doc_id",
        F.expr(_WORDS).alias("words"),
        F.expr(_LINES).alias("lines"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).alias("n_symbols"),
    )
    windows = parts.select(
        "doc_id",
        F.size("words").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(_WINDOWS).alias("windows"),
    )
    return windows.select(
        "doc_id",
        *[F.col(name).cast("long").alias(name) for name in MEASUREMENTS[:-1]],
        F.expr(_COVERED_WORDS).alias("n_repeat_words"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failures``, one bit per failed rule."""
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails_when), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measure(docs).withColumn("failures", bits)


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {rule.name: bit for bit, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in rules)


def passes(version: int = CURRENT_POLICY) -> Column:
    """True where a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(POLICIES[version])).cast("long")) == 0


def ablation(ledger_rows: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only this rule rejects.

    The ledger is first counted by failure mask, so at most 2 ** len(RULES)
    rows are left whatever its size.
    """
    mask = policy_mask(POLICIES[version])
    patterns = (
        ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failed"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
    rules = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,))).cast("long").alias("bit"))
        for name in POLICIES[version]
    ])
    return (
        patterns.select("failed", "n_docs", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n_docs"))), F.lit(0))
            .alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n_docs"))), F.lit(0))
            .alias("n_only_this"),
        )
    )


def keep_good(docs: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their columns unchanged.

    The whole row travels with its measurements, so no join by ``doc_id`` is
    needed. Unfolding a list of one row or none, instead of filtering, keeps
    Spark from copying the measuring expressions into the filter once per use.
    """
    judged = ledger(docs.select(whole_row(docs).alias("doc_id"), "text"))
    return judged.select(F.inline(F.when(passes(version), F.array("doc_id"))))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure mask and verdict for every document."""
    rows = ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = F.lit(policy_mask(BASE_RULES)).cast("long")
    return rows.select(
        "doc_id", *MEASUREMENTS, "failures",
        (F.col("failures").bitwiseAND(base) != 0).alias("base_failed"),
        passes().alias("kept"),
    )
