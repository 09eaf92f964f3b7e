"""Groups spelling variants: words that differ by one character, with the frequent form of each.

Near words are found by permuterm rotations.  A word is marked with a terminator and rotated, so that
``colour|`` also stands as ``ur|colo``, ``r|colou`` and so on.  Rotating a word until one
character comes last makes everything but this character a prefix: words that differ only there share the prefix,
and a word that lacks the character is the prefix itself.  Sorted by prefix, near words therefore stand together in
groups no larger than the alphabet, which are scanned for their most frequent members.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
_END = "|"
_LONGEST_ROTATED = 65  # characters; the rotations of a word take space with the square of its length
_HELD_WORDS = 1 << 18  # distinct words that a task counts before it passes them on


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_length`` characters occurs in all texts.

    Words are maximal runs of Latin letters, of which only A-Z are lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_runs = re.compile(f"[{LETTERS}]{{{min_length},}}").findall
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(long_runs((text.as_py() or b"").lower().decode()))
                if len(seen) > _HELD_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(word: Column) -> Column:
    """Prefixes of a word's rotations: one without each character in turn (``left_out``), then the whole rotations.

    ``indel`` marks those that a shorter word can meet; of equal neighbouring characters only the first is
    marked, as leaving out either gives the same word.
    """

    def turned(start: Column, rest: Column, left_out: Column, indel: Column) -> Column:
        prefix = F.concat(F.substr(word, rest), F.lit(_END), F.left(word, start - 1))
        return F.struct(prefix.alias("prefix"), left_out.alias("left_out"), indel.alias("indel"))

    def without(position: Column) -> Column:
        here = F.substr(word, position, F.lit(1))
        return turned(position, position + 1, here, (position == 1) | (here != F.substr(word, position - 1, F.lit(1))))

    def whole(position: Column) -> Column:
        return turned(position, position, F.lit(""), F.lit(True))

    length = F.length(word)
    return F.concat(F.transform(F.sequence(F.lit(1), length), without), F.transform(F.sequence(F.lit(1), length + 1), whole))


def _near_rotated(words: DataFrame) -> DataFrame:
    """Near words among those short enough to be rotated, as ``(word, n_near, near)`` per prefix that they share.

    A group holds one word for each character that can stand in the open place, and
    one without it, so its size is bounded by the alphabet.  A prefix and the character left out make up the
    word, so the word itself is not sent along.
    """
    words = words.where(F.length("word") <= _LONGEST_ROTATED)
    turns = words.select((-F.col("n")).alias("rank"), F.explode(_rotations(F.col("word"))).alias("turn"))
    members = turns.select("turn.prefix", F.struct("rank", "turn.left_out", "turn.indel").alias("member"))
    groups = members.groupBy("prefix").agg(F.array_sort(F.collect_list("member")).alias("members")).where(F.size("members") > 1)
    groups = groups.select(
        F.substring_index("prefix", _END, -1).alias("before"),
        F.substring_index("prefix", _END, 1).alias("after"),
        "members",
        F.filter("members", lambda m: m["left_out"] != "").alias("replaced"),
        F.filter("members", lambda m: (m["left_out"] != "") & m["indel"]).alias("longer"),
        F.filter("members", lambda m: m["left_out"] == "").alias("shorter"),
    )

    def word(member: Column) -> Column:
        return F.concat("before", member["left_out"], "after")

    def ranked(member: Column) -> Column:
        return F.when(member.isNotNull(), F.struct(member["rank"].alias("rank"), word(member).alias("word")))

    def first(members: str) -> Column:
        return F.get(members, F.lit(0))

    scanned = groups.select("*", F.explode("members").alias("m"))
    m, whole, indel = F.col("m"), F.col("m.left_out") == "", F.col("m.indel")
    beside = F.when(first("replaced")["left_out"] == m["left_out"], F.get("replaced", F.lit(1))).otherwise(first("replaced"))
    best = F.when(whole, ranked(first("longer"))).otherwise(F.least(ranked(beside), ranked(F.when(indel, first("shorter")))))
    n_near = F.when(whole, F.size("longer")).otherwise(F.size("replaced") - 1 + F.when(indel, F.size("shorter")).otherwise(0))
    found = scanned.select(word(m).alias("word"), n_near.alias("n_near"), best.alias("near"))
    return found.where("n_near > 0")


def _near_long(words: DataFrame) -> DataFrame:
    """Near words of which at least one is too long to be rotated, as ``(word, n_near, near)`` per pair.

    One edit leaves the first or the last half of a word as it is, so pairs are looked up by their halves and compared.
    """
    length = F.length("word")
    long = words.where(length >= _LONGEST_ROTATED).select("word", "n", length.alias("length"))
    halves = long.select("*", F.explode(F.expr("array_distinct(array(int(length div 2), int((length - 1) div 2)))")).alias("half"))
    first, last = F.expr("left(word, half)"), F.expr("right(word, half)")
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.xxhash64(text).alias("hash")) for side, text in (("first", first), ("last", last))])
    keyed = halves.select("word", "n", "length", "half", F.explode(sides).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    shorter, longer = F.least("a.length", "b.length"), F.greatest("a.length", "b.length")
    near = (F.col("a.half") == F.col("b.half")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.half") == F.floor(shorter / 2))
    near &= (F.col("a.word") != F.col("b.word")) & (longer > _LONGEST_ROTATED) & (F.levenshtein("a.word", "b.word", 1) == 1)
    # Pairs with both halves alike are taken once.
    near &= (F.col("a.key.side") == "first") | (F.expr("left(a.word, a.half)") != F.expr("left(b.word, b.half)"))
    best = F.struct((-F.col("b.n")).alias("rank"), F.col("b.word").alias("word"))
    return a.join(b, near).select(F.col("a.word").alias("word"), F.lit(1).alias("n_near"), best.alias("near"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near)`` for the words of ``(word, n)`` that have words one character away.

    ``near`` is the most frequent of them as ``(rank, word)`` with the negated count as rank; ties go to the word first in
    code-point order.
    """
    found = _near_rotated(words).unionByName(_near_long(words))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def _follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word reached from each word of ``(word, form)`` over forms of forms.

    Every form is several times as frequent as its word, so chains are short; each round doubles the steps taken.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words have at least ``min_length`` characters and ``min_count`` occurrences (``n``) in all texts.  Of the ``n_near``
    words that differ by one inserted, deleted or replaced character, the most frequent one (ties: the first in
    code-point order) is the word's form if it is at least ``ratio`` times as frequent.  ``root`` is reached by
    following forms to the last, and is the word itself if it has none.  ``form`` and ``form_n`` are null without a form.

    Null and empty texts have no words, repeated rows count again, an empty table gives an empty result, and columns other
    than the text are ignored.
    """
    words = materialize(count_words(docs, text_col, min_length).where(F.col("n") >= min_count), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = -F.col("near.rank") >= ratio * F.col("n")
    found = materialize(
        near.select(
            "word",
            F.when(is_form, F.col("near.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, -F.col("near.rank")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _follow_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
