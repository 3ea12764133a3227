"""Secret scan: rules for known forms, and a linear-chain random field for the rest."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.random_fields import ChainModel, shape, size_class
from tessera.llm.tagged_spans import Span, Token, chain_labels, chains, digest, joined, labelled_spans, train
from tessera.llm.workspace import as_text, documents

KINDS = ["assign", "access", "hex", "secret"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Texts without any of these hold no secret of a known form (checked by a linear-time matcher).
_MAYBE = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA|[0-9a-f]{24}"
#: Words before a value that speak for a secret.
_NAMES = re.compile(r"(?i)pass|pwd|secret|token|key|auth|cred|bearer|private|signature")
#: A run of tokens may hold a secret if it has a digit or an assignment.
_CANDIDATE = re.compile(r"[0-9]|[:=]\s*[\"']?[\w+/.@%-]{6}")
_CANDIDATE_MAYBE = r"[0-9]|[:=]\s*[\"']?[0-9A-Za-z+/.@%_-]{6}"


def _plain(token: str, before: str) -> bool:
    """Plain words are never secret, unless they are assigned to something."""
    return token.replace("-", "").replace(".", "").isalpha() and before[-1:] not in tuple(":=\"'")


def _disorder(token: str) -> str:
    n = len(token)
    return f"e{round(-sum(c / n * math.log2(c / n) for c in Counter(token).values()))}"


def _file_features(text: str) -> list[str]:
    marks = sum(text.count(c) for c in "=;{}")
    return ["file:code" if 100 * marks > len(text) else "file:prose", f"file:assigns{min(3, text.count(' = '))}"]


def features(tokens: list[Token], start: int, end: int, file: list[str]) -> list[list[str]]:
    """Features of the tokens of one chain: shape, size, disorder, neighbouring words and the file."""
    words = [t[2] for t in tokens]
    named = ["name" if _NAMES.search(w) else shape(w) if not w.isalpha() else "word" for w in words]
    out = []
    for k in range(start, end):
        w, near = words[k], named[max(0, k - 4):k]
        own = ["bias", f"s:{shape(w)}", size_class(w), _disorder(w), *file, f"p:{named[k - 1] if k else ''}", f"n:{named[k + 1] if k + 1 < len(named) else ''}"]
        if "name" in near:
            own.append(f"named:{size_class(w)}")
        if any(":" in x or "=" in x for x in words[max(0, k - 2):k]):
            own.append("assigned+name" if "name" in near else "assigned")
        out.append(own)
    return out


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of the known forms: leftmost matches of each kind, too short ones dropped."""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return out + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _examples(text: str, spans: list[tuple[int, int]] | None = None) -> list:
    if spans is None:
        # The value is the secret, not the name before it.
        spans = [m.span(2) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6] + [(s, e) for s, kind, e in base_spans(text) if kind]
    file = _file_features(text)
    return [(features(tokens, a, b, file), chain_labels(tokens[a:b], spans)) for tokens, a, b in chains(text, _CANDIDATE, _plain)]


def made_up_examples(n: int = 600) -> list:
    """Labelled chains of invented settings: secrets under names that the rules do not know, and harmless values."""
    pick = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    out = []
    for k in range(n):
        secret = k % 2 == 0
        if secret:
            name = pick.choice(["pwd", "auth", "credential", "private_key", "access_key", "client-secret-value", "Bearer", "signature_key"])
            value = "".join(pick.choice(letters) for _ in range(pick.randint(16, 44)))
        else:
            name = pick.choice(["version", "port", "date", "size", "id", "phone", "order", "build", "total", "page", "card"])
            value = pick.choice([str(pick.randint(1, 10**pick.randint(1, 16))), f"{pick.randint(1, 9)}.{pick.randint(0, 20)}.{pick.randint(0, 9)}",
                                 f"20{pick.randint(10, 29)}-0{pick.randint(1, 9)}-1{pick.randint(0, 9)}", f"part{pick.randint(1, 99)}.example.com"])
        text = f"{pick.choice(['the', 'set', 'with', 'of'])} {name}{pick.choice([' = ', ': ', '=', ' '])}" + pick.choice(["{}", '"{}"', "'{}'"]).format(value) + " and then more"
        at = text.index(value, text.index(name) + len(name))
        out += _examples(text, [(at, at + len(value))] if secret else [])
    return out


def secret_spans(text: str, model: ChainModel, base: list[Span]) -> list[Span]:
    """Spans that the random field adds: decoded by Viterbi, at least eight characters, apart from the known forms."""
    out, file = [], None
    for tokens, a, b in chains(text, _CANDIDATE, _plain):
        if tokens[b - 1][1] - tokens[a][0] < 8:
            continue
        file = file or _file_features(text)
        labels = model.viterbi(model.scores(features(tokens, a, b, file)))
        out += [(s, 3, e) for s, e in labelled_spans(labels, tokens[a:b]) if e - s >= 8 and not any(x < e and s < y for x, _, y in base)]
    return out


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans and n_secret of every document.

    Spans are ``kind:start:end`` in code points, by start, comma-joined.  Kind ``secret`` marks what
    the random field adds.  It is fitted on at most ``TRAINING_CHAINS`` chains from
    ``TRAINING_DOCUMENTS`` documents and on invented settings.  Null and empty texts have no
    spans; repeated rows are scanned alike; extra columns are ignored; an empty table gives an
    empty result.
    """
    model = train(docs, _examples, made_up_examples(), id_col, text_col)
    rows = as_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pc.match_substring_regex(batch.column(1), _MAYBE).to_pylist()
            maybe = pc.match_substring_regex(batch.column(1), _CANDIDATE_MAYBE).to_pylist()
            found = []
            for text, has, may in zip(batch.column(1), known, maybe):
                if not (has or may):
                    found.append((0, 0, 0, digest(""), "", 0))
                    continue
                text = text.as_py()
                base = base_spans(text) if has else []
                more = secret_spans(text, model, base) if may else []
                counts = Counter(kind for _, kind, _ in base)
                found.append((counts[0], counts[1], counts[2], digest(joined(base, KINDS)), joined(base + more, KINDS), len(more)))
            columns = list(zip(*found)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string() if k in (3, 4) else pa.int64()) for k, c in enumerate(columns))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_secret"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
                                "base_sha256 string, spans string, n_secret long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(documents(spark, data_dir))
