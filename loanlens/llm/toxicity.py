"""Toxicity scores that see through disguised spelling.

Disguised words (``m0r0n``, ``i d i o t``, ``looooser``) are restored first, as a noisy
channel: every written character could stand for several letters, a run of one letter
for one or two, and a gap for a word end or for nothing. The Viterbi path through that
lattice under a character language model of the whole corpus is the restored text. Words
that look disguised are always decoded, any other word with several readings if it is rare.

The restored words are scored by how much more often they, or words that begin like
them, occur in toxic than in clean labelled documents; a logistic regression over a
document's most telling words gives the score. Labels are the only supervision.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import regression
from loanlens.llm.scratch import stored

#: Letters that a disguising character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "l", "+": "t"}
#: Natural-log cost of reading a run of characters as the letter they resemble, and of dropping a gap.
SWAP_COST, GAP_COST = 1.0, 0.5

WORD = re.compile(r"[^\W\d_]+")
#: Within a word: single characters with gaps, look-alikes beside letters, one letter three times or more.
DISGUISED = re.compile(
    r"^\W*(?:[^\s.*_-][.*_-]){3,}[^\s.*_-]\W*$|[^\W\d_][0134578@$!|+9]+[^\W\d_]|^[0134578@$!|+9]{1,2}[^\W\d_]{2}"
    r"|([^\W\d_])\1\1"
)
#: Four or more single characters, each after a space.
SPACED = re.compile(r" (?:\S ){3,}\S(?!\S)")
#: A letter that is written twice, or a look-alike anywhere beside a letter: there are other readings.
AMBIGUOUS = re.compile(r"([^\W\d_])\1|[^\W\d_][0134578@$!|+9]|[0134578@$!|+9][^\W\d_]")
TWICE = re.compile(r"(\S)\1")
#: The first letter that each look-alike may stand for; the only other choice is between i and l.
ALIKE = str.maketrans({mark: letters[0] for mark, letters in LOOKALIKES.items()})
REPEATED, BREAKS, INNER_MARK = re.compile(r"(.)\1+"), re.compile(r"[\W\d_]+"), re.compile(r"![^!]")
#: A word is common if it is one in this many words, so there are no more common words than that.
COMMON_SHARE = 200_000
#: Letter triples rarer than one in this many letters count as unseen.
TRIGRAM_SHARE = 1_000_000
PREFIXES = range(3, 8)
#: So many letters of a word's outline decide whether it is decoded.
OUTLINE = 9
CACHE = 400_000


class Letters:
    """A character trigram model with words marked off by spaces, and the words too common to be disguises."""

    def __init__(self, trigrams: dict[str, int], common: frozenset[str] = frozenset()):
        self.common = common
        letters, bigrams = len({k[2] for k in trigrams}) + 1, Counter()
        for key, n in trigrams.items():
            bigrams[key[:2]] += n
        self.costs = {key: -math.log((n + 0.1) / (bigrams[key[:2]] + 0.1 * letters)) for key, n in trigrams.items()}
        self.unseen = {key: -math.log(0.1 / (n + 0.1 * letters)) for key, n in bigrams.items()}
        self.unknown = math.log(letters)

    def cost(self, before: str, letter: str) -> float:
        found = self.costs.get(before + letter)
        return self.unseen.get(before, self.unknown) if found is None else found

    def restore(self, written: str, pairs: bool = False) -> str:
        """The likeliest plain text behind ``written``: the Viterbi path through its lattice.

        With ``pairs``, what is written twice stays double; otherwise it may stand for one letter.
        """
        paths = {"  ": (0.0, "")}
        for char, run in groupby(written.lower()):
            options = self._readings(char, len(list(run)), pairs)
            reached: dict[str, tuple[float, str]] = {}
            for before, (cost, text) in paths.items():
                for letters, extra in options:
                    state, total = before, cost + extra
                    for letter in letters:
                        total += self.cost(state, letter)
                        state = state[1] + letter
                    if state not in reached or total < reached[state][0]:
                        reached[state] = (total, text + letters)
            paths = reached
        return min((cost + self.cost(state, " "), text) for state, (cost, text) in paths.items())[1]

    @staticmethod
    def _readings(char: str, count: int, pairs: bool) -> list[tuple[str, float]]:
        if not char.isalpha() and char not in LOOKALIKES:
            return [("", GAP_COST), (" ", 0.0)]
        cost = SWAP_COST if char in LOOKALIKES else 0.0
        sizes = (1,) if count == 1 else (2,) if count == 2 and pairs else (1, 2)
        readings = [(x * n, cost) for x in LOOKALIKES.get(char, char) for n in sizes]
        return [*readings, (" ", 0.0)] if char == "!" else readings


def letter_model(documents: DataFrame, text: str = "text") -> Letters:
    """Character trigram counts over all words of all documents, and the common words.

    Tasks hand over word counts, so what is gathered grows with the vocabulary. Only
    trigrams and words above a fixed share of the corpus reach the driver, so their
    number is bounded whatever the size or the scripts of the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                words.update((value or "").lower().split())
                if len(words) > CACHE:
                    yield pd.DataFrame(words.items(), columns=["word", "n"])
                    words.clear()
        yield pd.DataFrame(words.items(), columns=["word", "n"])

    def trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for word, n in zip(batch["word"], batch["n"]):
                for part in WORD.findall(word):
                    padded = f"  {part} "
                    for i in range(len(part) + 1):
                        found[padded[i : i + 3]] += n
        yield pd.DataFrame(found.items(), columns=["letters", "n"])

    words = documents.select(F.col(text).alias("text")).mapInPandas(count, "word string, n bigint")
    words = stored(words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    count_words, count_letters = words.agg(F.sum("n"), F.sum(F.col("n") * F.length("word"))).first()
    rows = (
        words.mapInPandas(trigrams, "letters string, n bigint").groupBy("letters").agg(F.sum("n").alias("n"))
        .where(F.col("n") * TRIGRAM_SHARE >= (count_letters or 0)).collect()
    )
    common = words.where(F.col("n") * COMMON_SHARE >= (count_words or 0)).where(F.col("word").rlike(AMBIGUOUS.pattern))
    return Letters(dict(map(tuple, rows)), frozenset(row["word"] for row in common.collect()))


def _joined(text: str | None) -> list[str]:
    """The text's words as written, with single spaced-out characters taken together."""
    return SPACED.sub(lambda m: " " + m[0][1:].replace(" ", "."), f" {text or ''}").split()


@lru_cache(CACHE // 4)
def _restored(written: str, letters: Letters) -> list[list[str]]:
    """The lower-cased words behind one written word, for each way to read what is written twice."""
    plain = written.lower()
    if not DISGUISED.search(written) and (plain in letters.common or not AMBIGUOUS.search(plain)):
        return [WORD.findall(plain)]
    return [WORD.findall(letters.restore(written, pairs)) for pairs in ((False, True) if TWICE.search(plain) else (False,))]


def restored_words(text: str | None, letters: Letters) -> set[str]:
    """The distinct lower-cased words of a text, disguised ones restored."""
    return {word for written in set(_joined(text)) for words in _restored(written, letters) for word in words}


def _traits(word: str) -> list[str]:
    """What a word is recognised by: itself and its beginnings."""
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)]


def _outline(letters: str) -> str:
    """What all readings of a word have in common: one letter for those alike, none repeated."""
    return REPEATED.sub(r"\1", letters.replace("l", "i"))[:OUTLINE]


class Lexicon(dict):
    """Telling weights of written words, worked out when first met and forgotten when too many.

    ``counts`` holds how many toxic and clean documents have each trait. ``own`` is the
    label of the documents measured if they are among those counted, so that each is
    judged by the others only.
    """

    def __init__(self, letters: Letters, counts: dict[str, tuple[int, int]], toxic: int, clean: int,
                 own: int | None = None):
        super().__init__()
        self.letters, self.counts, self.sizes, self.own = letters, counts, (toxic, clean), own
        self.telling = {trait: odds for trait in counts if (odds := self._log_odds(trait)) > 2.0}
        self.outlines = {_outline(trait.removesuffix("-")) for trait in self.telling}
        self.lengths = sorted({len(outline) for outline in self.outlines})

    def __missing__(self, written: str) -> tuple[float, ...]:
        if len(self) > CACHE:
            self.clear()
        weights: tuple[float, ...] = ()
        if self.may_tell(written):
            readings = [tuple(w for word in words if (w := self.weight(word)))
                        for words in _restored(written, self.letters)]
            weights = max(readings, key=sum)
        self[written] = weights
        return weights

    def may_tell(self, written: str) -> bool:
        """False only if no way to read the word has a telling trait, so that it need not be decoded.

        A reading can start a word at the beginning, after a break or after an exclamation mark.
        """
        plain = written.lower()
        if plain in self.letters.common:
            return True
        parts = [plain]
        if not plain.isalpha():
            parts = BREAKS.sub(" ", plain.translate(ALIKE)).split()
            if len(parts) > 8 or INNER_MARK.search(plain) or not all(map(str.isalpha, parts)):
                return True
        for i in range(len(parts)):
            outline = _outline("".join(parts[i:]))
            if not self.outlines.isdisjoint([outline[:n] for n in self.lengths]):
                return True
        return False

    def _log_odds(self, trait: str) -> float:
        toxic, clean = self.counts[trait]
        toxic, clean = toxic - (self.own == 1), max(0, clean - (self.own == 0))
        if toxic <= 1:
            return 0.0
        return math.log((toxic + 0.5) / (self.sizes[0] + 1)) - math.log((clean + 0.5) / (self.sizes[1] + 1))

    def weight(self, word: str) -> float:
        """The largest log-odds of the word's telling traits, zero if it has none."""
        return max(self.telling.get(trait, 0.0) for trait in _traits(word))

    def features(self, text: str | None) -> list[float]:
        """The three most telling words' weights and the share of telling words, in logs."""
        written = _joined(text)
        weights = sorted((w for found in map(self.__getitem__, written) if found for w in found), reverse=True)
        strong = sum(w > 3.5 for w in weights)
        return [*weights[:3], *[0.0] * (3 - len(weights)), math.log1p(100 * strong / max(1, len(written)))]


class Model:
    """A fitted scorer: ``score(texts)`` gives the chance that each text is labelled toxic."""

    def __init__(self, lexicon: Lexicon, coefficients: np.ndarray):
        self.settings = lexicon.letters, lexicon.counts, *lexicon.sizes
        self.lexicon, self.coefficients = lexicon, coefficients

    def __reduce__(self):
        return _model, (self.settings, self.coefficients)

    def score(self, texts: pd.Series) -> np.ndarray:
        found = [self.lexicon.features(t) for t in texts]
        return regression.predict(self.coefficients, np.array(found, float).reshape(-1, 4))


def _model(settings: tuple, coefficients: np.ndarray) -> Model:
    return Model(Lexicon(*settings), coefficients)


def train(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
          label: str = "toxic", sample: int = 20_000) -> Model:
    """Fit the scorer on at most ``sample`` labelled documents, chosen by a hash of the id.

    Rows with a null id or label are left out, an id with several labels counts as toxic
    if any says so, and of several texts of an id the last in order is read. If one class is missing, every text gets the same score.
    """
    chosen = (
        labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(doc_id).alias("key")).agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("key"), "key").limit(sample)
    )
    letters = letter_model(documents, text)
    # At most ``sample`` small rows.
    texts = documents.select(F.col(doc_id).alias("key"), F.col(text).alias("text"))
    texts = stored(texts.join(F.broadcast(chosen), "key").groupBy("key").agg(
        F.max("text").alias("text"), F.max("label").alias("label")).drop("key"), "labelled").repartition(
        documents.sparkSession.sparkContext.defaultParallelism)

    def traits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [Counter(), Counter()]
        for batch in batches:
            for value, toxic in zip(batch["text"], batch["label"]):
                found[toxic].update({trait for word in restored_words(value, letters) for trait in _traits(word)})
        yield pd.DataFrame([(k, found[1][k], found[0][k]) for k in found[0].keys() | found[1].keys()],
                           columns=["trait", "toxic", "clean"])

    sizes = dict(texts.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (
        texts.mapInPandas(traits, "trait string, toxic bigint, clean bigint")
        .groupBy("trait").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") > 2) & (F.col("toxic") * (clean + 1) > 4 * F.col("clean") * (toxic + 1))).collect()
    )
    known = letters, {t: (a, b) for t, a, b in counts}, toxic, clean

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        others = [Lexicon(*known, own) for own in (0, 1)]
        for batch in batches:
            rows = [(y, others[y].features(t)) for t, y in zip(batch["text"], batch["label"])]
            yield pd.DataFrame(rows, columns=["label", "features"])

    measured = texts.mapInPandas(measure, "label int, features array<double>").collect()
    if not toxic or not clean:
        return Model(Lexicon(*known), np.array([30.0 if toxic else -30.0, 0, 0, 0, 0]))
    x, y = np.array([r[1] for r in measured]), np.array([r[0] for r in measured], float)
    return Model(Lexicon(*known), regression.fit(x, y))


def score(documents: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """``documents`` with the chance that each whole text is toxic; null and empty texts are scored too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return documents.withColumn(into, of(F.col(text)))
