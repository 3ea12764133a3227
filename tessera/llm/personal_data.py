"""Personal data: rules for known forms, and a random field whose skip edges keep repeated tokens consistent."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.random_fields import BEGIN, INSIDE, LABELS, OUTSIDE, ChainModel, pass_messages, shape, size_class
from tessera.llm.tagged_spans import Span, Token, chain_labels, chains, digest, joined, labelled_spans, train
from tessera.llm.workspace import as_text, documents

KINDS = ["email", "ip", "card", "phone", "personal"]
#: Both take a whole run of characters at once, and group 1 tells whether it goes on as an address.  What follows a
#: run does not depend on where in it a match starts, so no start but the first is ever tried.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Score for two alike tokens of a document to be both personal or both not.
AGREEMENT = 8.0
#: A token is marked when it is personal with at least this probability.
CERTAIN = 0.8
_CANDIDATE = re.compile(r"[0-9@]")
_NAMES = re.compile(r"(?i)^(?:tel|phone|mobile|fax|call|born|birth|dob|ssn|passport|account|iban|card|mail|e-mail|email|address|id)$")


def _plain(token: str, before: str) -> bool:
    return token.isalpha()


def luhn(digits: str) -> bool:
    """Whether a digit string has a right check digit."""
    own = [int(d) for d in reversed(digits)]
    return sum(own[::2]) % 10 + sum(sum(divmod(2 * d, 10)) for d in own[1::2]) % 10 in (0, 10)


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of the known forms: leftmost matches of each kind, failing ones dropped."""
    out: list[Span] = []
    if "@" in text:
        out += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    for m in IP.finditer(text) if "." in text else ():
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m.group()) <= 15]
    return out


def features(tokens: list[Token], start: int, end: int) -> list[list[str]]:
    """Shape and size of each token of a chain, and the words around it."""
    words = [t[2] for t in tokens]
    named = ["name:" + w.lower() if _NAMES.match(w) else "word" if w.isalpha() else shape(w) for w in words]
    out = []
    for k in range(start, end):
        own = ["bias", f"s:{shape(words[k])}", size_class(words[k]), f"p:{named[k - 1] if k else ''}", f"n:{named[k + 1] if k + 1 < len(named) else ''}"]
        if "@" in words[k]:
            own.append("at")
        if any(x.startswith("name:") for x in named[max(0, k - 3):k]):
            own.append("named")
        out.append(own)
    return out


def _examples(text: str, spans: list[tuple[int, int]] | None = None) -> list:
    spans = [(s, e) for s, _, e in base_spans(text)] if spans is None else spans
    return [(features(tokens, a, b), chain_labels(tokens[a:b], spans)) for tokens, a, b in chains(text, _CANDIDATE, _plain)]


def made_up_examples(n: int = 500) -> list:
    """Labelled chains of invented sentences: identifiers in forms that the rules do not know, and harmless numbers."""
    pick, out = random.Random(3), []
    number = lambda k: "".join(pick.choice("0123456789") for _ in range(k))
    for k in range(n):
        personal = k % 2 == 0
        if personal:
            name, value = pick.choice([("ssn", f"{number(3)}-{number(2)}-{number(4)}"), ("phone", f"{number(3)}-{number(3)}-{number(4)}"), ("tel", number(10)),
                                       ("passport", "C" + number(8)), ("account", number(10)), ("born", f"{number(2)}.{number(2)}.19{number(2)}")])
        else:
            name, value = pick.choice([("in", "20" + number(2)), ("page", number(2)), ("version", f"{number(1)}.{number(1)}"), ("about", number(5)),
                                       ("order", number(7)), ("code", number(16)), ("the", number(16)), ("of", number(4))])
        text = f"with the {name}{pick.choice([' ', ': ', ' is '])}{value} and then more"
        at = text.index(value, text.index(name) + len(name))
        out += _examples(text, [(at, at + len(value))] if personal else [])
    return out


def _alike(token: str) -> str:
    """Tokens with the same key share a label: digits without marks, else letters and digits in lower case."""
    digits = "".join(c for c in token if c.isdigit())
    return digits if len(digits) >= 6 else "".join(c for c in token.lower() if c.isalnum())


def personal_spans(text: str, model: ChainModel, base: list[Span], agreement: float = AGREEMENT) -> list[Span]:
    """Spans that the random field adds, apart from the known forms.

    Every run of tokens is a chain, and alike tokens of the document are all tied to one of
    them, so a number marked in one place is marked in the others, however many there are.
    Tokens of known forms are fixed as personal; where alike tokens have one, they are tied to it.
    """
    runs = list(chains(text, _CANDIDATE, _plain))
    if not runs:
        return []
    known = [(s, e) for s, _, e in base]
    scores, edges, potentials, places, fixed, at = [], [], [], {}, {}, 0
    agree = np.full((LABELS, LABELS), 0.0)
    agree[OUTSIDE, OUTSIDE] = agree[BEGIN:, BEGIN:] = agreement
    for tokens, a, b in runs:
        own = model.scores(features(tokens, a, b))
        for k, label in enumerate(chain_labels(tokens[a:b], known) if known else ()):
            if label != OUTSIDE:
                own[k] = -1e3
                own[k, label] = 0.0
                fixed.setdefault(_alike(tokens[a + k][2]), at + k)
        scores.append(own)
        for k in range(a, b):
            here = at + k - a
            if k > a:
                edges.append((here - 1, here))
                potentials.append(model.moves)
            key = _alike(tokens[k][2])
            if len(key) >= 4:
                places.setdefault(key, []).append(here)
        at += b - a
    for key, alike in places.items():
        centre = fixed.get(key, alike[0])
        edges += [(centre, here) for here in alike if here != centre]
        potentials += [agree] * (len(alike) - 1)
    chances = pass_messages(np.concatenate(scores), np.array(edges, np.int64).reshape(-1, 2), np.array(potentials).reshape(-1, LABELS, LABELS))
    out, at = [], 0
    for tokens, a, b in runs:
        own = chances[at:at + b - a]
        labels = np.where(1 - own[:, OUTSIDE] < CERTAIN, OUTSIDE, np.where(own[:, BEGIN] >= own[:, INSIDE], BEGIN, INSIDE)).tolist()
        at += b - a
        out += [(s, 4, e) for s, e in labelled_spans(labels, tokens[a:b]) if e - s >= 6 and not any(x < e and s < y for x, y in known)]
    return out


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans and n_personal of every document.

    Spans are ``kind:start:end`` in code points, by start, comma-joined.  Kind ``personal`` marks
    what the random field adds.  It is fitted on at most ``TRAINING_CHAINS`` chains from
    ``TRAINING_DOCUMENTS`` documents and on invented sentences.  Null and empty texts have no
    spans; repeated rows are scanned alike; extra columns are ignored; an empty table gives an
    empty result.
    """
    model = train(docs, _examples, made_up_examples(), id_col, text_col)
    rows = as_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, may in zip(batch.column(1), pc.match_substring_regex(batch.column(1), "[0-9@]").to_pylist()):
                if not may:
                    found.append((0, 0, 0, 0, digest(""), "", 0))
                    continue
                text = text.as_py()
                base = base_spans(text)
                more = personal_spans(text, model, base)
                counts = Counter(kind for _, kind, _ in base)
                found.append((*(counts[k] for k in range(4)), digest(joined(base, KINDS)), joined(base + more, KINDS), len(more)))
            columns = list(zip(*found)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string() if k in (4, 5) else pa.int64()) for k, c in enumerate(columns))],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_personal"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_email long, n_ip long, n_card long, n_phone long, "
                                "base_sha256 string, spans string, n_personal long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, data_dir))
