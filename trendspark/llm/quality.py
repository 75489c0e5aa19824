"""Quality rules as a ledger of measurements and failure bits, in DataFrame operations only.

Every rule is evaluated once per document.  The ledger keeps what was measured and one bit
for each rule failed, so a policy is only a mask: applying another version of it, or asking
what a rule contributes, needs no second look at the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from trendspark.llm.text import WORD, documents, words_of

WINDOW = 5
_SYMBOLS = "#*$%&|<>"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE_CHARACTERS = " \t\n\v\f\r"

#: Each rule by name, as the condition of failing it.  A rule's bit is its place in this list,
#: so new rules go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_upper > word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "too_many_words": "n_words > 1000000",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that a document has to pass."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_windows"))
PROSE = Policy(
    "prose", 1, ("too_few_words", "repeated_windows", "symbols", "repeated_lines", "shouting", "word_length")
)


def _count_of(characters: str) -> Column:
    """How many characters of the text stand in ``characters``."""
    return (F.length("text") - F.length(F.translate("text", characters, ""))).cast("long")


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash for each window of WINDOW words."""
    ahead = range(1, WINDOW)
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in ahead)),
    )


def _covered(hashes: Column) -> Column:
    """Words covered by the windows whose hash stands in ``hashes`` more than once."""
    places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    neighbours = F.zip_with(
        places,
        F.concat(F.slice(places, 2, F.size(places)), F.array(F.lit(None).cast("struct<h:bigint,i:int>"))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(neighbours, lambda pair: pair.isNotNull()))))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )


def quality_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every row of ``docs`` and ``failed_rules``, one bit for each rule failed.

    A null or empty text has no words and fails ``too_few_words``.  Repeated rows and null ids
    are measured like any other row; an empty table gives an empty ledger.
    """
    measured = (
        documents(docs)
        .select(
            "doc_id",
            words_of(F.col("text")).alias("words"),
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
            (F.length("text") - _count_of(_SPACE_CHARACTERS)).alias("word_chars"),
            _count_of(_SYMBOLS).alias("n_symbols"),
            _count_of(_UPPER).alias("n_upper"),
        )
        .withColumn("hashes", _window_hashes(F.col("words")))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            # Most texts repeat no window, so only the others pay for finding the places.
            F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), _covered(F.col("hashes")))
            .otherwise(0)
            .cast("long")
            .alias("n_repeat_words"),
            "n_upper",
            F.size("lines").cast("long").alias("n_lines"),
        )
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def failed(policy: Policy) -> Column:
    """Whether a row of the ledger fails any rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) != 0


def apply_policy(ledger: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``: no rule of the base or of ``policy`` failed."""
    return ledger.withColumn("base_failed", failed(BASE)).withColumn("kept", ~failed(BASE) & ~failed(policy))


def ablations(ledger: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """For each rule of ``policy``: the documents that fail it, and those that fail nothing else.

    The second figure is what dropping the rule would let through.
    """
    own = F.col("failed_rules").bitwiseAND(F.lit(policy.mask))
    masks = ledger.groupBy(own.alias("own")).agg(F.count("*").alias("n"))
    rules = F.array(
        *(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules)
    )
    return (
        masks.select("own", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("own").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("own") == F.col("bit"), F.col("n")).otherwise(0)).alias("failing_only_this"),
        )
    )
