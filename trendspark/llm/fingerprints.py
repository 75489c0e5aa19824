"""Document fingerprints of closed syncmers, in DataFrame operations only.

A text is read as a sequence of words.  Of all stretches of K words, those are chosen whose
smallest inner pair of words, by hash, stands at one of the two ends.  Whether a stretch is
chosen depends on its own words alone, so an edit changes the anchors it touches and no other,
and about half of all stretches are chosen wherever a passage stands.  Each anchor keeps its
place, so two fingerprints tell not only how much two texts share but also where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trendspark.llm.text import documents, words_of

#: Words of an anchor, and of the inner stretches that decide whether it is chosen.
K, INNER = 5, 2

_ANCHOR = "struct<place:int,hash:int>"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column) -> Column:
    """The closed syncmers of a text in order: the number of their first word, and a hash of their words.

    A text of fewer than K words is one anchor; a null text or one without words has none.
    """

    def of_words(words: Column) -> Column:
        inner = F.transform(words, lambda w, i: F.hash(w, *(F.get(words, i + k) for k in range(1, INNER))))
        return (
            F.when(F.size(words) >= K, _let(inner, lambda hashes: chosen(hashes, F.size(words) - K + 1)))
            .when(F.size(words) > 0, F.array(F.struct(F.lit(0).alias("place"), F.hash(words).alias("hash"))))
            .otherwise(F.array().cast(f"array<{_ANCHOR}>"))
        )

    def chosen(hashes: Column, stretches: Column) -> Column:
        def anchor(first: Column, place: Column) -> Column:
            *middle, last = (F.get(hashes, place + k) for k in range(1, K - INNER + 1))
            at_end = F.least(first, last) <= F.least(*middle)
            return F.when(at_end, F.struct(place.alias("place"), F.hash(first, *middle, last).alias("hash")))

        return F.filter(F.transform(F.slice(hashes, F.lit(1), stretches), anchor), lambda a: a.isNotNull())

    return _let(words_of(F.coalesce(text, F.lit(""))), of_words)


def fingerprint(hashes: Column) -> Column:
    """The hashes of a text's anchors as text: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of the distinct anchors of two texts, given by their hashes, that stand in both: 0 to 1.

    Of two texts as long, it is the part that they have in common.  Two texts without words are alike.
    """
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def document_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, anchors`` for every row of ``docs``.

    Null and empty texts have no anchors; repeated rows and null ids are treated like any other
    row, and equal texts have equal anchors.  An empty table gives an empty result.  Other columns are
    left behind.
    """
    return documents(docs).select("doc_id", anchors(F.col("text")).alias("anchors"))


def shared_passages(pairs: DataFrame, least: int = 2) -> DataFrame:
    """Where the two texts of each pair agree, from their anchors alone.

    ``pairs`` has ``a_id, a, b_id, b``, with the anchors of both texts.  Anchors with equal hashes whose
    places differ by the same number of words belong to one alignment; ``a_start`` and ``b_start`` are the
    first words of its first anchor, ``n_words`` reaches to the end of its last, and ``n_anchors``, at
    least ``least``, says how many support it.  Anchors that a text repeats have no place of their own and
    do not count.  Pairs that share nothing have no row.
    """
    sides = [
        pairs.select("a_id", "b_id", F.inline(side))
        .groupBy("a_id", "b_id", "hash")
        .agg(F.min("place").alias(f"{side}_start"), F.count("*").alias("n"))
        .where("n = 1")
        .drop("n")
        for side in ("a", "b")
    ]
    shift = (F.col("b_start") - F.col("a_start")).alias("shift")
    return (
        sides[0]
        .join(sides[1], ["a_id", "b_id", "hash"])
        .groupBy("a_id", "b_id", shift)
        .agg(
            F.min("a_start").alias("a_start"),
            F.min("b_start").alias("b_start"),
            (F.max("a_start") - F.min("a_start") + K).alias("n_words"),
            F.count("*").alias("n_anchors"),
        )
        .where(F.col("n_anchors") >= least)
        .drop("shift")
    )
