"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language has a
zstandard raw-content dictionary made of some of its texts; a text is compressed with each
of them, piece by piece so that the dictionary counts to the end of a long text, and the
smallest result names the language.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from trendspark.llm.text import documents

UNKNOWN = "und"
_LEVEL = 3
_PIECE = 2048
#: In a learned language, the second-best one takes at least this share more.  Text that is in none of them
#: compresses about equally badly with each.
LEAST_MARGIN = 0.04
#: Texts of fewer bytes often compress alike with every dictionary, so their margin tells nothing.
SHORT = 40
Dictionaries = tuple[tuple[str, bytes], ...]


def equal_share(lengths: Iterable[int], total: int) -> int:
    """The most that each text may give so that all together give no more than ``total``."""
    rest = sorted(lengths)
    for k, length in enumerate(rest):
        share = total // (len(rest) - k)
        if length > share:
            return share
        total -= length
    return max(rest, default=0)


def learn_dictionaries(
    labelled: DataFrame, texts_per_language: int = 128, dictionary_bytes: int = 100_000
) -> Dictionaries:
    """A dictionary for each language of ``labelled`` (``doc_id, text, lang``).

    Of every language, at most ``texts_per_language`` texts are read: those with the smallest
    hash in each of so many groups of ids.  Together they give up to ``dictionary_bytes`` characters, short
    texts all of theirs and longer ones equal shares of the rest.  The most frequent language comes first.
    Rows without text or language teach nothing, and of rows with one id and language one teaches.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    key = F.xxhash64(F.col("doc_id"), F.lit("language"))
    chosen = usable.groupBy("lang", F.pmod(key, F.lit(texts_per_language)).alias("slot")).agg(
        F.min(F.struct(key.alias("key"), F.length("text").alias("length"), F.xxhash64("text").alias("digest"))).alias("text"),
        F.count("*").alias("n"),
    )
    frequency: dict[str, int] = {}
    lengths: dict[str, list[int]] = {}
    keys = []
    for row in chosen.select("lang", "n", "text.key", "text.length").collect():
        frequency[row.lang] = frequency.get(row.lang, 0) + row.n
        lengths.setdefault(row.lang, []).append(row.length)
        keys.append(row.key)
    if not keys:
        return ()
    shares = F.create_map(
        *(F.lit(x) for lang, found in lengths.items() for x in (lang, equal_share(found, dictionary_bytes)))
    )
    rows = usable.where(key.isin(keys)).select(
        "lang", key.alias("key"), F.length("text").alias("length"), F.xxhash64("text").alias("digest"),
        F.substring("text", F.lit(1), shares[F.col("lang")]).alias("part"),
    )
    sample = rows.groupBy("lang", "key").agg(F.min(F.struct("length", "digest", "part")).alias("text"))
    parts: dict[str, list[str]] = {}
    for row in sorted(sample.select("lang", "key", "text.part").collect(), key=lambda r: (r.lang, r.key)):
        parts.setdefault(row.lang, []).append(row.part)
    order = sorted(parts, key=lambda lang: (-frequency[lang], lang))
    return tuple((lang, _plain("\n".join(parts[lang])).encode()) for lang in order)


def _plain(text: str) -> str:
    """Lower case and single spaces, so that layout and capitals do not hide the words."""
    return " ".join(text.lower().split())


@lru_cache(maxsize=2)
def _compressors(dictionaries: Dictionaries) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        options = zstandard.ZstdCompressionParameters.from_level(
            _LEVEL, source_size=_PIECE, dict_size=len(content), min_match=3, strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        data.precompute_compress(compression_params=options)
        made.append(zstandard.ZstdCompressor(dict_data=data, compression_params=options))
    return made


def compressed_sizes(text: str, dictionaries: Dictionaries) -> list[int]:
    """The bytes that the whole text takes with each dictionary."""
    data = f" {_plain(text)} ".encode()
    pieces = [data[k : k + _PIECE] for k in range(0, len(data), _PIECE)]
    return [sum(len(c.compress(piece)) for piece in pieces) for c in _compressors(dictionaries)]


def identify(text: Column, dictionaries: Dictionaries, least_margin: float = LEAST_MARGIN) -> Column:
    """``lang, margin, score, accepted`` of a text.

    ``margin`` is how many bytes the second-best language takes more, and ``score`` the same
    as a confidence from 0 to 1.  Ties go to the first, more frequent language.  A text is accepted if
    the margin is at least the share ``least_margin`` of its compressed size, or if it has under SHORT
    bytes, too few to tell.  A text that is null or has no letter is ``und`` with margin and score 0
    and not accepted, and so is any text if no language was learned.
    """

    def classify(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            row = {"lang": UNKNOWN, "margin": 0, "score": 0.0, "accepted": False}
            if value and dictionaries and any(map(str.isalpha, value)):
                sizes = compressed_sizes(value, dictionaries)
                best = min(range(len(sizes)), key=sizes.__getitem__)
                margin = min((s - sizes[best] for k, s in enumerate(sizes) if k != best), default=sizes[best])
                accepted = margin >= least_margin * sizes[best] or len(_plain(value).encode()) < SHORT
                row = {
                    "lang": dictionaries[best][0], "margin": margin, "score": (margin + 1) / (margin + 2), "accepted": accepted
                }
            rows.append(row)
        return pa.array(rows, pa.struct([
            ("lang", pa.string()), ("margin", pa.int64()), ("score", pa.float64()), ("accepted", pa.bool_())
        ]))

    return F.arrow_udf(classify, "struct<lang:string,margin:bigint,score:double,accepted:boolean>")(text)


def identify_documents(docs: DataFrame, dictionaries: Dictionaries, least_margin: float = LEAST_MARGIN) -> DataFrame:
    """``doc_id, lang_pred, score, margin, accepted`` for every row of ``docs``, as ``identify`` has them."""
    found = documents(docs).select("doc_id", identify(F.col("text"), dictionaries, least_margin).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin", "found.accepted")
