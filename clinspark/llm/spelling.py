"""Group the spelling variants of a corpus's words.

1. Words are counted by Spark. Two words one edit apart differ by at most one in length and in the number of
   letters of each letter group, so words are dealt into blocks by these counts, and each block is compared only
   with itself and the blocks one step away.
2. Inside a task, the product of two matrices of letter counts gives the squared distance of every pair at once. One edit
   changes it by two at most. The few pairs that close are verified letter by letter.
3. A much more frequent neighbour is taken as the word's proper form, and forms are followed to the last one.

A block of many words is cut into tiles, and every pair of tiles is a group of its own, so no task holds more than two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.llm.scratch import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letter groups of about equal frequency in European languages; all other letters are a fourth group.
GROUPS = ("eiuy", "aon", "tshc")
# Words in a tile, and letters in it if words are very long.
TILE, TILE_LETTERS = 2048, 1 << 22
# Letter counts are kept for so many letters; others share a place, which brings words closer, never apart.
_DIMENSIONS = 64
# A word is at home in a tile, or visits it from the tile's own block or from another.
HOME, OWN, GUEST = 0, 1, 2


def word_counts(docs: DataFrame, shortest: int, text_col: str = "text") -> DataFrame:
    """(word, n) for all runs of Latin letters with at least ``shortest`` of them, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}})"), F.lit(1))
    counts = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _steps() -> list[tuple[int, ...]]:
    """Changes of (letters, letters of each listed group) that one edit can make, each pair of blocks in one direction only."""
    one = [(1, *[int(i == g) for i in range(len(GROUPS))]) for g in range(len(GROUPS) + 1)]
    swaps = [tuple(a - b for a, b in zip(one[i], one[j])) for i in range(len(one)) for j in range(i)]
    return [(0,) * (len(GROUPS) + 1), *swaps, *one]


def _tiles(words: Column, length: Column) -> Column:
    return F.ceil(words / F.greatest(F.lit(1), F.least(F.lit(TILE), F.floor(F.lit(TILE_LETTERS) / length))))


def _letters(words: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of code points per word, zeros after its end."""
    return np.array(words.to_pylist(), f"<U{width}").view(np.uint32).reshape(len(words), width)


def _profile(letters: np.ndarray) -> np.ndarray:
    """How often each word holds each letter, and the sum of the squares."""
    row, at = np.nonzero(letters)
    flat = np.bincount(row * _DIMENSIONS + letters[row, at] % _DIMENSIONS, minlength=len(letters) * _DIMENSIONS)
    # Single precision is exact up to 2,048 letters, whose squares, doubled, stay below 2 ** 24.
    counts = flat.reshape(len(letters), _DIMENSIONS).astype(np.float32 if letters.shape[1] <= 2048 else np.float64)
    return np.column_stack([counts, (counts * counts).sum(1)])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of every pair of profiles, from one product."""
    one = lambda z: np.ones((len(z), 1), z.dtype)
    return np.hstack([-2 * x[:, :-1], x[:, -1:], one(x)]) @ np.hstack([y[:, :-1], one(y), y[:, -1:]]).T


def _one_edit(a: np.ndarray, b: np.ndarray, same_length: np.ndarray) -> np.ndarray:
    """Whether each word of ``a`` becomes the one of ``b`` by replacing one letter or, if ``b`` is longer, by inserting one."""
    equal = a == b
    head = np.where(equal.all(1), a.shape[1], equal.argmin(1))
    # From the first difference on, the shorter word must be equal to the longer one without its letter there.
    later = np.arange(a.shape[1] - 1) >= head[:, None]
    inserted = ((a[:, :-1] == b[:, 1:]) | ~later).all(1)
    return np.where(same_length, (~equal).sum(1) == 1, inserted)


def _compare(group: pa.Table) -> pa.Table:
    """Pairs of words one edit apart, between the words of a tile and those that visit it."""
    home, guests = group.filter(pc.equal(group["side"], HOME)), group.filter(pc.not_equal(group["side"], HOME))
    found = []
    if len(home) and len(guests):
        width = len(home["word"][0].as_py())
        a, b = _letters(guests["word"], width), _letters(home["word"], width)
        own, same_length = np.asarray(guests["side"]) == OWN, a[:, -1] != 0
        i, j = np.divmod(np.flatnonzero(_distances(_profile(a), _profile(b)) <= 2), len(b))
        for part in np.array_split(np.arange(len(i)), len(i) * width // TILE_LETTERS + 1):
            u, v = i[part], j[part]
            near = _one_edit(a[u], b[v], same_length[u])
            found.append((u[near], v[near]))
        i, j = (np.concatenate(side) for side in zip(*found))
        left, right = guests["word"].take(pa.array(i)), home["word"].take(pa.array(j))
        pairs = pa.table({"u": left, "v": right, "n_u": guests["n"].take(pa.array(i)), "n_v": home["n"].take(pa.array(j))})
        # Words of the tile's own block meet from both sides.
        return pairs.filter(pc.or_(pa.array(~own[i]), pc.less(left, right)))
    return pa.table({"u": pa.array([], pa.string()), "v": pa.array([], pa.string()), "n_u": pa.array([], pa.int64()), "n_v": pa.array([], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """(u, v, n_u, n_v): each pair of the distinct words of (word, n) that is one edit apart, once."""
    length = F.length("word")
    counts = [length, *[length - F.length(F.translate("word", g, "")) for g in GROUPS]]
    words = words.select("word", "n", F.array(*counts).alias("block"), F.xxhash64("word").alias("spot"))
    # The step at 0 stays in the block.
    steps = F.posexplode(F.array(*[F.array(*map(F.lit, s)) for s in _steps()])).alias("at", "step")
    moved = F.zip_with("block", "step", lambda x, y: x + y)

    sizes = saved(words.groupBy("block").agg(F.count("*").alias("words")), "blocks")
    visits = sizes.select("words", "block", steps).select("words", moved.alias("block")).groupBy("block").agg(F.sum("words").alias("visits"))
    size = F.element_at("block", 1)
    sizes = saved(sizes.join(visits, "block").select("block", _tiles(F.col("words"), size).alias("tiles"), _tiles(F.col("visits"), size).alias("parts")), "tiles")

    columns = ["block", "tile", "part", "side", "word", "n"]
    home = words.join(sizes, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "*", F.pmod("spot", "tiles").alias("tile"), F.lit(HOME).alias("side")).select(columns)
    guests = words.select("*", steps).withColumn("block", moved).join(sizes, "block").withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "block", "tile", F.pmod("spot", "parts").alias("part"), F.when(F.col("at") == 0, OWN).otherwise(GUEST).alias("side"), "word", "n")
    both = home.union(guests).withColumn("block", F.array_join("block", " "))
    return both.groupBy("block", "tile", "part").applyInArrow(_compare, "u string, v string, n_u long, n_v long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): follow each word's form to the last, twice as far in each round."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """Per word (word, form, root, n, n_near, form_n): its more usual spelling.

    Words are runs of Latin letters, A-Z lower-cased, of ``shortest`` letters or more that occur ``least`` times. Two are near if one
    inserted, deleted or replaced letter sets them apart. ``form`` is the most frequent near word, the first in code-point order among
    equals, if it occurs ``ratio`` times as often as the word; else null. ``root`` is the last form that forms
    lead to, the word itself if it has none. ``n`` and ``form_n`` are occurrences, and ``n_near`` counts near words.

    Null and empty texts hold no words. Very long texts and words are taken whole. Repeated rows count
    each time. A table without words gives no rows; other columns are ignored.
    """
    words = saved(word_counts(docs, shortest, text_col).where(F.col("n") >= least), "words")
    near = saved(near_words(words), "near-words")
    both = near.union(near.select("v", "u", "n_v", "n_u"))
    best = F.min(F.struct((-F.col("n_v")).alias("n"), F.col("v").alias("word")))
    best = both.groupBy(F.col("u").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    found = saved(words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"),
                                                          F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
