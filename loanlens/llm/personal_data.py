"""Finding e-mail addresses, IP addresses, payment cards and phone numbers in text.

Well-formed data is found by fixed patterns with checks (``base_spans``). A linear-chain
conditional random field over word shapes adds data written in looser forms, such as
``(555) 010-1234`` or ``ann (at) example.org``. It is trained in a second from a small
table of labelled examples and decoded by Viterbi for a whole batch of texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, index of the kind, end

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Made-up examples: each value is labelled with its kind, ``#`` stands for any digit.
EXAMPLES = {
    "email": ["ann.lee@mail.example.org", "info##@shop#.example.com", "j_doe@example.net,", "joe (at) example.com",
              "kim [at] mail.example.org", "t.ray(at)example.net", "<sam##@example.com>"],
    "ip": ["10.##.#.###", "192.168.#.##", "##.###.##.###,", "(172.16.##.#)"],
    "card": ["################", "#### #### #### ####", "####-####-####-####", "#### ###### #####", "###############."],
    "phone": ["+# (###) ###-####", "(###) ###-####", "###-###-####", "+## ## #### ####", "+##-###-######", "###.###.####",
              "(###)###-####."],
    "": ["20##", "$#,###.##", "#.#", "##", "20##-##-##", "token = \"#a##f#c##e#b####d#f#\"", "###", "#####", "##:##",
         "no. ####", "#/##", "page ##", "#.#.#", "##%", "@home", "v#.##.#", "a##-b##", "##########", "#, #, #"],
}
FILLER = "the to with call mail from pay at is, and under server card write. me on For number or".split()
LOOSE_AT = r"[\[(] ?at ?[\])]"
TRIGGER = re.compile(r"[0-9@]|" + LOOSE_AT)
CONTEXT = 40
TOKEN = re.compile(r"\S+")
#: Tokens longer than LONG, such as addresses with parameters or text without spaces, are read in these parts.
LONG, PART = 40, re.compile(r"[^\s,;:<>\"'=|/{}&?]+")
ROUNDS, STEP, PENALTY = 120, 0.2, 0.02


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """Well-formed data: leftmost matches per kind, those that fail their check dropped, sorted."""
    found: list[Span] = []
    at, floor = text.find("@"), 0
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        floor = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, 0, floor := domain.end()))
        at = text.find("@", floor)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def examples(copies: int = 12, seed: int = 7) -> pd.DataFrame:
    """The small labelled table: columns ``tokens`` and ``labels`` (0 for none, else the kind's index + 1)."""
    random, rows = np.random.default_rng(seed), []
    for kind, values in EXAMPLES.items():
        label = KINDS.index(kind) + 1 if kind else 0
        for value in values * copies:
            value = "".join(str(random.integers(10)) if c == "#" else c for c in value).split()
            left, right = (list(random.choice(FILLER, random.integers(0, 4))) for _ in range(2))
            rows.append((left + value + right, [0] * len(left) + [label] * len(value) + [0] * len(right)))
    return pd.DataFrame(rows, columns=["tokens", "labels"])


def _shape(token: str) -> str:
    """The token with letters as A or a and digits as 9; runs longer than four are shortened."""
    plain = "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in token)
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1+", plain)


def _features(tokens: Sequence[str]) -> list[list[str]]:
    shapes = ["^", *map(_shape, tokens), "$"]
    rough = [re.sub(r"(.)\1+", r"\1", re.sub(r"[^\w@.()+-]", "", s)) for s in shapes]
    return [
        [f"s{shapes[i]}", f"r{rough[i]}", f"p{rough[i - 1]}", f"n{rough[i + 1]}", f"pr{rough[i - 1]} {rough[i]}",
         f"rn{rough[i]} {rough[i + 1]}", f"d{min(17, len(_digits(tokens[i - 1])))}"]
        for i in range(1, len(shapes) - 1)
    ]


class Field:
    """A linear-chain conditional random field over token features."""

    def __init__(self, table: pd.DataFrame):
        """Maximise the likelihood of the labels in ``table`` (see ``examples``) with a squared penalty."""
        featured = [_features(tokens) for tokens in table["tokens"]]
        names = sorted({f for row in featured for token in row for f in token})
        self.index = {name: i + 1 for i, name in enumerate(names)}  # 0 stands for unseen features
        n = len(KINDS) + 1
        self.emit, self.move = np.zeros((len(names) + 1, n)), np.zeros((n, n))
        x, mask = self._padded(featured)
        y = np.zeros(mask.shape, int)
        for row, labels in zip(y, table["labels"]):
            row[: len(labels)] = labels
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.emit, self.move)]
        for turn in range(1, ROUNDS + 1):
            for w, g, (m, v) in zip((self.emit, self.move), self._gradient(x, mask, y), moments):
                g = g / len(x) - PENALTY * w / 10
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w += STEP * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
            self.emit[0] = 0

    def _padded(self, featured: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((len(featured), max(map(len, featured)), 7), int)
        mask = np.zeros(x.shape[:2], bool)
        for i, row in enumerate(featured):
            x[i, : len(row)] = [[self.index.get(f, 0) for f in token] for token in row]
            mask[i, : len(row)] = True
        return x, mask

    def _gradient(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected counts of emissions and moves, by forward and backward sums."""
        scores = np.exp(self.emit[x].sum(2).clip(-30, 30))
        step, (rows, length, n) = np.exp(self.move), scores.shape
        ahead, behind = np.empty_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            new = (ahead[:, t - 1] @ step) * scores[:, t]
            ahead[:, t] = np.where(mask[:, t, None], new / new.sum(1, keepdims=True), ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            new = (behind[:, t + 1] * scores[:, t + 1]) @ step.T
            behind[:, t] = np.where(mask[:, t + 1, None], new / new.sum(1, keepdims=True), 1.0)
        chance = ahead * behind
        chance *= (mask / chance.sum(2))[:, :, None]
        emit = np.zeros_like(self.emit)
        np.add.at(emit, x, ((np.eye(n)[y] - chance) * mask[:, :, None])[:, :, None, :])
        pairs = ahead[:, :-1, :, None] * step * (behind * scores)[:, 1:, None, :]
        pairs *= (mask[:, 1:] / pairs.sum((2, 3)))[:, :, None, None]
        move = -pairs.sum((0, 1))
        np.add.at(move, (y[:, :-1][mask[:, 1:]], y[:, 1:][mask[:, 1:]]), 1.0)
        return emit, move

    def decode(self, sentences: list[list[str]], most: int = 100_000) -> list[np.ndarray]:
        """The likeliest labels of every sentence, by Viterbi over groups of similar length."""
        labels: list = [None] * len(sentences)
        order = sorted(range(len(sentences)), key=lambda i: len(sentences[i]))
        while order:
            size = max(1, most // len(sentences[order[-1]]))
            group, order = order[-size:], order[:-size]
            x, mask = self._padded([_features(sentences[i]) for i in group])
            best, back = self.emit[x[:, 0]].sum(1), []
            for t in range(1, x.shape[1]):
                through = best[:, :, None] + self.move
                new = through.max(1) + self.emit[x[:, t]].sum(1)
                back.append(np.where(mask[:, t, None], through.argmax(1), np.arange(len(self.move))))
                best = np.where(mask[:, t, None], new, best)
            path = [best.argmax(1)]
            for step in reversed(back):
                path.append(step[np.arange(len(group)), path[-1]])
            found = np.array(path[::-1]).T
            for row, i in enumerate(group):
                labels[i] = found[row, : len(sentences[i])]
        return labels


def _windows(text: str) -> Iterable[tuple[int, int]]:
    """Parts of the text around digits and at-signs, cut at white space; only there can data stand."""
    start = end = -1
    for m in TRIGGER.finditer(text):
        if m.start() < end - CONTEXT:
            continue
        if m.start() - CONTEXT > end:
            if end >= 0:
                yield start, end
            start = max(0, m.start() - CONTEXT)
            while start > 0 and not text[start - 1].isspace():
                start -= 1
        end = min(len(text), m.end() + CONTEXT)
        while end < len(text) and not text[end].isspace():
            end += 1
    if end >= 0:
        yield start, end


def _tokens(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Where the tokens of a window begin and end."""
    found = []
    for m in TOKEN.finditer(text, start, end):
        parts = PART.finditer(text, *m.span()) if m.end() - m.start() > LONG else [m]
        found += [part.span() for part in parts]
    return found


def _plausible(kind: int, text: str) -> bool:
    digits = len(_digits(text))
    if kind == 0:
        return bool(re.search(r"\w ?(?:@|" + LOOSE_AT + r") ?\w+[\w-]*\.\w", text))
    if kind == 1:
        return bool(IP.fullmatch(text)) and all(len(p) <= 3 and int(p) <= 255 for p in text.split("."))
    return 14 <= digits <= 19 and _luhn(_digits(text)) if kind == 2 else 10 <= digits <= 15


def find(texts: Iterable[str | None], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """Per text the base spans, and all spans: those and what the field adds beside them."""
    texts = [t or "" for t in texts]
    bases = [base_spans(t) for t in texts]
    places = [(i, tokens) for i, t in enumerate(texts) for a, b in _windows(t) if (tokens := _tokens(t, a, b))]
    found = [list(b) for b in bases]
    for (i, tokens), labels in zip(places, field.decode([[texts[i][a:b] for a, b in p] for i, p in places])):
        ends = [*np.flatnonzero(np.diff(labels)) + 1, len(labels)]
        for first, last in zip([0, *ends], ends):
            if kind := int(labels[first]):
                a, b = tokens[first][0], tokens[last - 1][1]
                while a < b and not (texts[i][a].isalnum() or texts[i][a] in "(+"):
                    a += 1
                while b > a and not texts[i][b - 1].isalnum():
                    b -= 1
                clear = all(b <= s or e <= a for s, _, e in found[i])
                if clear and _plausible(kind - 1, texts[i][a:b]):
                    found[i].append((a, kind - 1, b))
    return [(base, sorted(spans)) for base, spans in zip(bases, found)]


def personal_data(documents: DataFrame, table: pd.DataFrame | None = None, text: str = "text") -> DataFrame:
    """``documents`` with ``base`` and ``spans``: arrays of (kind, start, end) in code points, by start.

    ``table`` holds the labelled examples, by default the built-in ones. Null and
    empty texts hold nothing. Columns named ``base`` or ``spans`` are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Field(examples() if table is None else table))
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"

    @F.pandas_udf(f"base {kind}, spans {kind}")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [tuple([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in both)
                 for both in find(texts, shared.value)]
        return pd.DataFrame(found, columns=["base", "spans"])

    return documents.withColumn("spans", of(F.col(text))).withColumns(
        {"base": F.col("spans.base"), "spans": F.col("spans.spans")})


def redact(documents: DataFrame, table: pd.DataFrame | None = None, text: str = "text") -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind in angle brackets; null stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(Field(examples() if table is None else table))

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _replaced(t, spans)
                          for t, (_, spans) in zip(texts, find(texts, shared.value))], dtype=object)

    return documents.withColumn(text, of(F.col(text)))


def _replaced(text: str, spans: list[Span]) -> str:
    parts, end = [], 0
    for a, kind, b in spans:
        if b > end:
            parts += [text[end:a], f"<{KINDS[kind].upper()}>"] if a >= end else []
            end = b
    return "".join([*parts, text[end:]])
