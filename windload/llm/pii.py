"""Personal data in texts: fixed patterns, and a conditional random field for the rest.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers
exactly as they are defined. A linear-chain conditional random field over word
shapes, trained from the small labelled table below, adds what has no fixed
form: secrets, account numbers, and phone numbers or addresses written another
way. It labels words with a digit or an '@', the words around them, and what
follows a cue such as 'password'; the chain falls apart into short runs of such
words, and they are decoded together by Viterbi.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "contact", "secret", "account")
BASE_KINDS = KINDS[:4]

# Made-up examples. [kind words] marks a span; `known` is what the patterns find anyway.
LABELLED = """
write to [known anna.berg@example.org] for help
you reach me under jo [known 55@mail4.example.com] any time
sent from [known x_1@host.example.net] on monday
of the house.[known 23@mail3.example.com] and then
the server [known 10.20.30.40] did not answer
login from [known 192.0.2.17] was refused
de la [known 248.167.124.71] que es
call [known +1 (974) 555-3436] after noon
ruf an [known +49 30 5550 1234] heute
and the [known +1 (017) 555-7713] was there
tel [contact (030) 555-1234] in the office
phone [contact 030 5550 7788] or come by
phone: [contact 555-0142] after six
fax [contact (212) 555-0199] works too
call me at [contact 020 7946 0018] please
mobile [contact 0171 5550123] at night
mail anna [contact (at)example.org2] now
paid with card [known 4111 1111 1111 1111] yesterday
the number [known 4795522935961213] was charged
was [known 4572801887383181] erlytion that
token = [secret "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"] in the file
the token = [secret "04dbebab91ab85687d33e0aa17c2"] was lost
und token = [secret "269b1cea0846965f2d3ecb5cdb87c0edc7a7a587"] de
secret: [secret 9f8e7d6c5b4a39281706f5e4d3c2b1a0] do not share
password = [secret hunter42x!] for all
password: [secret Tr0ub4dor&3] is old
passwd [secret s3cr3tpa55] again
api_key = [secret "AKx93JfQ20LmZp47TrWv"] here
key = [secret "b7f3a9c1d5e2486097ab"] stays
bearer [secret eyJ0eXAiOiJKV1QiLCJhbGciOi9] header
iban [account DE89 3704 0044 0532 0130 00] for rent
pay to [account GB29 NWBK 6016 1331 9268 19] today
account [account 12-3456-789012] is closed
account number [account 0012345678] please
ssn [account 078-05-1120] on the form
passport [account C01X00T47] expires soon
iban [account FR14 2004 1010 0505 0001 3M02 606] is ours
iban: [account MT84 MALT 0110 0001 2345 MTLC AST0 01S] please
pay to [account NL91 ABNA 0417 1643 00] by friday
password = [secret swordfish] for all
password: [secret opensesame] is old
the password: [secret Wintergarden] was lost
passwd = [secret letmein] again
secret = [secret "correcthorsebattery"] in the file
secret: [secret qwertzuiop] do not share
token = [secret "kQzWvTxRbNmLpHsD"] was here
token: [secret abcdefghijkl] de
api_key = [secret XkPqLmZrTvWn] here
key = [secret "mnbvcxylkjhg"] stays
bearer [secret QmFzZVNpeHR5Rm91ckVuY29kZWQ] header
bearer [secret kjHgFdSaPoIuZtReWqYxCvBnM] header
[secret password=swordfish] was set
[secret token="qpwoeiruty"] in the file
in 1998 the house was sold
on 12 may 2021 we met
the year 2024 was warm and 2025 is not
about 12,5 percent of 300 people
version 2.14.1 came out
it costs $12.50 or 11 euro
at 10:30 the train leaves
page 12 of 345 in chapter 7
see section 3.2 and table 4
the a1 road and the b52 plane
1. first 2. second 3. third
4*** 17%%% 22### and
between 100 and 1000000 rows
order 66 came at 2024-05-17 again
room 101 has 2 beds
http://example.org/en/7712?page=2 is a link
the @ sign and @name are signs
h2o and co2 and mp3
ran 26.2 miles in 3:59:59
the key to the house was lost
the secret of the old wood is safe
a token of love and a bearer of news
enter your password and log in
the password is required for all users
on account of the rain we left
what is an iban and who needs one
the key = value form is common
the key: patience and hard work
account: savings or current
your account: open it today
key: see the table below
IN 1998 THE HOUSE WAS SOLD
the US had 50 states and the EU 27 members
NATO met in 2019 in LONDON with 29 flags
"""

_MARK = re.compile(r"\[(\w+) ([^\]]*)\]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_HINT = re.compile(r"[0-9@]")
_CUE = re.compile(r"(?i)(?<![a-z])(?:passw(?:or[dt]|d)|passphrase|secret|token|(?:api|access)?key|bearer|iban|account|passport)(?![a-z])")
_AROUND, _AFTER_CUE = 2, 6
_NEXT = {n: re.compile(rf"(?:[\x20\x09-\x0D]+[^\x20\x09-\x0D]+){{0,{n}}}") for n in (_AROUND, _AFTER_CUE)}
_GROUP = re.compile(r"[^0-9@]*[0-9@]|[A-Z]{1,6}\W*\Z")
_DIGIT = re.compile(r"[0-9]")
_SPACES = " \t\n\x0b\x0c\r"
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts, so others are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LABELS = ("none", "known", "contact", "secret", "account")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _octet(part: str) -> bool:
    return not part or len(part) < 4 and int(part) < 256


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            yield "email", start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all e-mail and IP addresses, card and phone numbers, in text order.

    Per kind, matches are leftmost and do not overlap; one that fails its check
    (parts up to 255; 14 to 19 digits and the Luhn sum; 10 to 15 digits) is
    dropped and not tried again from a later start.
    """
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_octet(p.lstrip("0")) for p in m[0].split("."))]
        for found in _CARD.finditer(text):
            if found.end() - found.start() >= 14:
                digits = found[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    spans.append(("card", *found.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _places(text: str) -> Iterator[tuple[int, int]]:
    """From where to where words are labelled around each hint and after each cue, in text order."""
    done, hint, cue = 0, _HINT.search(text), _CUE.search(text)
    while hint or cue:
        is_hint = not cue or hint is not None and hint.start() <= cue.start()
        start = (hint if is_hint else cue).start()
        end = _WORD.match(text, start).end()
        for step in range(1 + _AROUND * is_hint):
            while step and start > done and text[start - 1] in _SPACES:
                start -= 1
            while start > done and text[start - 1] not in _SPACES:
                start -= 1
        done = end
        yield start, _NEXT[_AROUND if is_hint else _AFTER_CUE].match(text, end).end()
        hint = _HINT.search(text, end) if hint and hint.start() < end else hint
        cue = _CUE.search(text, end) if cue and cue.start() < end else cue


def _runs(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of neighbouring words to label, each with the two words before it."""

    def run(start: int, end: int) -> tuple[str, list[tuple[int, int]]]:
        return " ".join(text[max(0, start - 40) : start].split()[-2:]), [m.span() for m in _WORD.finditer(text, start, end)]

    first = last = None
    for start, end in _places(text):
        if first is not None and start > last and text[last:start].strip(_SPACES):
            yield run(first, last)
            first = None
        first, last = (start, end) if first is None else (first, max(last, end))
    if first is not None:
        yield run(first, last)


def _shape(word: str) -> str:
    marks = ("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:64])
    return "".join(key for key, _ in groupby(marks))


@lru_cache(1 << 16)
def _own_features(word: str) -> tuple[str, ...]:
    shape, digits = _shape(word), sum(c.isdigit() for c in word)
    bare = word.strip("\"'.,;:!?")
    cue = _CUE.search(word)
    return (
        "any", f"shape {shape[:12]}", f"size {min(len(word), 40).bit_length()}", f"digits {min(digits, 20).bit_length()}",
        f"share {4 * digits // len(word)}", f"starts {shape[0]}", f"ends {shape[-1]}", f"turns {min(len(shape), 24) // 4}",
        f"hex {len(bare) >= 16 and all(c in '0123456789abcdefABCDEF' for c in bare)}", f"quoted {word[0] == word[-1:] == chr(34)}",
        f"mail {'@' in word} {'.' in word}", f"sets {bool(cue) and word[cue.end() : cue.end() + 1] in ('=', ':') and len(word) > cue.end() + 4}",
    )


def run_features(before: str, words: list[str]) -> Iterator[list[str]]:
    """Names of the features of each word of a run.

    Neighbouring words with a digit, an '@' or only a few capitals form a group
    and share what stands before it; any other word is a group of its own.
    """
    at = 0
    while at < len(words):
        end = at + 1
        if _GROUP.match(words[at]):
            while end < len(words) and _GROUP.match(words[end]):
                end += 1
        ahead = " ".join([*before.split(), *words[max(0, at - 2) : at]][-2:])
        sign = ahead[-1:] if ahead[-1:] in ("=", ":") else ""
        shared = [f"run {min(end - at, 5)}", *(f"after {name}" for name in re.findall(r"[a-z_]+", ahead.lower()))]
        shared += [f"after sign {sign}", f"told {bool(_CUE.search(ahead))} {bool(sign)}"]
        for i in range(at, end):
            plain = not _HINT.search(words[i])
            yield [*_own_features(words[i]), f"place {min(i - at, 2)}", *shared, f"plain {plain} {shared[-1]} {len(words[i]) > 3}"]
        at = end


@dataclass(frozen=True)
class Field:
    """A trained conditional random field: weights per feature and label, and per pair of neighbouring labels."""

    names: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, runs: list[tuple[str, list[str]]], longest: int) -> np.ndarray:
        """Score of each label for each word; runs are padded with the first label."""
        scores = np.zeros((len(runs), longest, len(_LABELS)))
        scores[:, :, 1:] = -1e9
        for r, (before, words) in enumerate(runs):
            for i, features in enumerate(run_features(before, words)):
                known = [self.names[f] for f in features if f in self.names]
                scores[r, i] = self.weights[known].sum(axis=0)
        return scores

    def decode(self, runs: list[tuple[str, list[str]]]) -> list[np.ndarray]:
        """The best labels of every run, by Viterbi over runs of like length at a time."""
        found: list[np.ndarray] = [None] * len(runs)
        order = sorted(range(len(runs)), key=lambda r: len(runs[r][1]))
        for _, members in groupby(order, key=lambda r: len(runs[r][1]).bit_length()):
            members = list(members)
            for start in range(0, len(members), 4096):
                part = members[start : start + 4096]
                longest = len(runs[part[-1]][1])
                scores = self.scores([runs[r] for r in part], longest)
                best, back = scores[:, 0] + self.moves[0], np.zeros((len(part), longest, len(_LABELS)), np.int8)
                for t in range(1, longest):
                    ways = best[:, :, None] + self.moves
                    back[:, t] = ways.argmax(axis=1)
                    best = ways.max(axis=1) + scores[:, t]
                label = (best + self.moves[:, 0]).argmax(axis=1)
                labels = np.zeros((len(part), longest), np.int8)
                for t in range(longest - 1, -1, -1):
                    labels[:, t] = label
                    label = back[np.arange(len(part)), t, label]
                for r, row in zip(part, labels):
                    found[r] = row[: len(runs[r][1])]
        return found


def _examples(table: str) -> list[tuple[str, list[str], list[int]]]:
    """Runs of words with their labels from a marked table."""
    found = []
    for line in table.strip().splitlines():
        text, spans, done = "", [], 0
        for mark in _MARK.finditer(line):
            text += line[done : mark.start()]
            spans.append((len(text), len(text) + len(mark[2]), _LABELS.index(mark[1])))
            text, done = text + mark[2], mark.end()
        text += line[done:]
        for before, run in _runs(text):
            labels = [next((k for s, e, k in spans if s < end and start < e), 0) for start, end in run]
            found.append((before, [text[s:e] for s, e in run], labels))
    return found


def train_field(table: str = LABELLED, steps: int = 300, penalty: float = 0.02) -> Field:
    """Fit the field to a marked table by gradient ascent on the likelihood of its labels."""
    examples = _examples(table)
    names: dict[str, int] = {}
    for before, words, _ in examples:
        for features in run_features(before, words):
            for feature in features:
                names.setdefault(feature, len(names))
    rows = [[np.array([names[f] for f in features]) for features in run_features(before, words)] for before, words, _ in examples]
    n = len(_LABELS)
    weights, moves = np.zeros((len(names), n)), np.zeros((n, n))
    squares = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    for _ in range(steps):
        slopes = [-penalty * weights, -penalty * moves]
        for (_, _, labels), features in zip(examples, rows):
            scores = np.array([weights[f].sum(axis=0) for f in features])
            ahead, behind = [scores[0] + moves[0]], [moves[:, 0]]
            for score in scores[1:]:
                ahead.append(score + np.logaddexp.reduce(ahead[-1][:, None] + moves, axis=0))
            for score in scores[:0:-1]:
                behind.append(np.logaddexp.reduce(moves + score + behind[-1], axis=1))
            behind.reverse()
            total = np.logaddexp.reduce(ahead[-1] + moves[:, 0])
            for t, (feature, label) in enumerate(zip(features, labels)):
                gap = -np.exp(ahead[t] + behind[t] - total)
                gap[label] += 1
                np.add.at(slopes[0], feature, gap)
                if t:
                    slopes[1] -= np.exp(ahead[t - 1][:, None] + moves + scores[t] + behind[t] - total)
                    slopes[1][labels[t - 1], label] += 1
            slopes[1][0] -= np.exp(ahead[0] + behind[0] - total)
            slopes[1][0, labels[0]] += 1
            slopes[1][:, 0] -= np.exp(ahead[-1] + moves[:, 0] - total)
            slopes[1][labels[-1], 0] += 1
        for value, slope, square in zip((weights, moves), slopes, squares):
            square += slope**2
            value += 0.3 * slope / np.sqrt(square)
    return Field(names, weights, moves)


def find_spans(texts: list[str], field: Field) -> list[list[tuple[str, int, int]]]:
    """All spans of each text: those of the patterns, and those the field adds beside them."""
    found = [base_spans(text) for text in texts]
    runs, places = [], []
    for i, text in enumerate(texts):
        for before, run in _runs(text):
            runs.append((before, [text[s:e] for s, e in run]))
            places.append((i, run))
    for (i, run), labels in zip(places, field.decode(runs)):
        for label, words in groupby(zip(labels, run), key=lambda x: x[0]):
            words = [place for _, place in words]
            if label > 1:
                start, end = words[0][0], words[-1][1]
                if not any(s < end and start < e for kind, s, e in found[i] if kind in BASE_KINDS):
                    found[i].append((_LABELS[label], start, end))
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))) for spans in found]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_FOUND_COLUMNS = pa.schema([
    ("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in BASE_KINDS),
    ("base_sha256", pa.string()), ("spans", pa.string()),
])


def _slices(column: pa.Array, chars: int = 1 << 22) -> Iterator[list[str]]:
    """The texts of a column, some at a time; null counts as empty."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py() or "")
        size += len(part[-1])
        if size > chars:
            yield part
            part, size = [], 0
    yield part


def find_personal_data(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """Where each document holds personal data.

    Returns doc_id, the number of spans of each fixed pattern (n_email, n_ip,
    n_card, n_phone), base_sha256 (of these spans in the form kind:start:end, by
    start and then by kind, joined by commas) and spans (all spans in that form).
    Positions are code points, the end exclusive.

    A null text counts as empty and has no spans. Repeated rows give equal rows;
    an empty table gives an empty result; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field or train_field())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in _slices(batch.column("text")):
                for spans in find_spans(texts, shared.value):
                    base = [span for span in spans if span[0] in BASE_KINDS]
                    rows.append(
                        {f"n_{kind}": sum(s[0] == kind for s in base) for kind in BASE_KINDS}
                        | {"base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(), "spans": _joined(spans)}
                    )
            for row, doc_id in zip(rows, batch.column("doc_id")):
                row["doc_id"] = doc_id.as_py()
            yield pa.RecordBatch.from_pylist(rows, _FOUND_COLUMNS)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its kind in brackets."""
    pieces, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            pieces += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def mask_personal_data(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """The same rows and columns with personal data in `text` masked; a null text stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(field or train_field())

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            column, done = batch.column(at), []
            for texts in _slices(column):
                done += [masked(text, spans) for text, spans in zip(texts, find_spans(texts, shared.value))]
            texts = pa.array([t if v.is_valid else None for t, v in zip(done, column)], column.type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return documents.mapInArrow(mask, documents.schema)
