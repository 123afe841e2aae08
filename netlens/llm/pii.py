"""Personal data in texts by weak supervision.

Exact rules find e-mail and IP addresses, card and phone numbers; those spans
always stand. Other suspicious spans (secrets, account numbers, numbers that
are almost a card or phone number) get votes from labelers that look at the
format, look them up among known issuers, countries and dummy values, and look at
cue words nearby and at the surroundings. Expectation-maximisation
over all votes of the corpus estimates how far each labeler can be trusted, and
a logistic classifier over the spans' own shape is trained on the outcome. It
decides on every span, also where the labelers are silent.

Models are learnt from counts of vote and shape patterns. There are at most a
few thousand different ones, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.storage import stored

#: Kinds of the exact rules, then kinds that only the classifier adds.
BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "secret", "account", "id")

_DIGIT = re.compile(r"[0-9]")
_ALNUM = re.compile(r"[^\W_]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# Only whole runs of digits can start a match, so looking at their beginnings is enough.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Look left and right of every @, so long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the exact rules find, by kind, then start."""
    out = [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return out
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return out + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


_SPELLED_AT = re.compile(r"[\[(](?:at|AT)[\])]")
#: Shapes worth a vote. All but spelled-out e-mail addresses contain digits.
SUSPECTS = (
    ("secret", re.compile(r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}+")),
    ("account", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")),
    ("id", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
    ("phone", re.compile(r"(?<![0-9)+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")),
    ("card", re.compile(r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![0-9])")),
    ("email", re.compile(r"(?<![\w.])[\w.+-]{1,64} ?[\[(](?:at|AT)[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[\w-]{2,64})+")),
)
#: Words that announce each kind, in the languages of the corpus.
CUES = {
    "secret": ("token", "secret", "password", "passwort", "passwd", "api_key", "apikey", "key", "contraseña", "clave", "passe"),
    "account": ("iban", "account", "konto", "compte", "cuenta"),
    "id": ("ssn", "social", "security", "tax", "steuer", "sécurité", "seguridad"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "email": ("email", "e-mail", "mail", "contact", "kontakt", "correo"),
}
#: Words before numbers that are about something else.
OTHERS = ("version", "license", "isbn", "doi", "commit", "sha", "order", "page", "chapter", "figure", "http", "www")
CONTEXT = 32

#: Beginnings of keys and tokens that well-known services issue.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "github_pat_", "glpat-", "hf_", "npm_", "pk_live_", "rk_live_", "sk-", "sk_live_", "xoxb-", "xoxp-")
#: Parts of values that stand for a secret in manuals and templates.
DUMMY_PARTS = ("0123456789", "1234567890", "abcdefgh", "changeme", "deadbeef", "dummy", "example", "placeholder", "xxxxxxxx", "your_", "your-")
#: Lengths of international bank account numbers by country.
IBAN_LENGTHS = {
    "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27,
    "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27,
    "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26,
}
#: First digits of cards by issuer: Visa, Mastercard, American Express, Discover, JCB, Maestro.
CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "22", "23", "24", "25", "26", "27", "34", "37", "6011", "65", "35", "50", "67")
#: Social security numbers that were printed in adverts and so belong to nobody.
PRINTED_IDS = ("078-05-1120", "219-09-9999", "123-45-6789")
#: Top-level domains that most addresses end in, and names that are reserved for examples.
TOP_DOMAINS = ("at", "ch", "com", "de", "edu", "es", "eu", "fr", "gov", "info", "io", "it", "mx", "net", "org", "uk")
EXAMPLE_DOMAINS = ("example", "invalid", "test", "localhost")


def _known(kind: str, found: str) -> int:
    """What the lists of issuers, countries and dummy values say of a suspect: 1 personal, -1 not, 0 nothing."""
    if kind == "secret":
        return -1 if any(part in found.lower() for part in DUMMY_PARTS) else int(found.startswith(KEY_PREFIXES))
    if kind == "account":
        return 1 if IBAN_LENGTHS.get(found[:2]) == len(found.replace(" ", "")) else -1
    if kind == "card":
        return 0 if found.startswith(CARD_PREFIXES) else -1
    if kind == "id":
        return -1 if found in PRINTED_IDS else 0
    if kind == "phone":
        return -1 if re.fullmatch("55501[0-9]{2}", _digits(found)[3:]) else 0  # kept free for films and manuals
    names = re.findall(r"[\w-]+", found.lower())
    return -1 if set(names[-2:]) & set(EXAMPLE_DOMAINS) else int(names[-1] in TOP_DOMAINS)


def _iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _votes(kind: str, found: str, before: str, after: str) -> list[int]:
    """Each labeler's vote on a suspect: 1 personal, -1 not, 0 silent."""
    digits, words = _digits(found), re.findall(r"[^\W\d]+(?:[-_][^\W\d]+)*", before.lower())
    if kind == "secret":
        form = 1 if 0.1 < len(digits) / len(found) < 0.95 and len(set(found)) >= 8 else -1
    elif kind == "card":
        form = -1  # with a right check digit it is an exact span
    elif kind == "account":
        form = 1 if _iban(found) else -1
    elif kind == "id":
        form = 1 if found[:3] not in ("000", "666") and found[0] != "9" and found[4:6] != "00" else -1
    else:
        form = 1
    cue = 1 if any(w in CUES[kind] for w in words[-4:]) else 0
    other = -1 if any(w in OTHERS for w in words[-3:]) else 0
    assigned = 1 if re.search(r"[=:]\s*[\"']?\Z", before) else 0
    dull = -1 if kind != "email" and (not digits or len(set(digits)) <= 2) else 0
    quoted = 1 if before[-1:] in ("'", '"') and after[:1] == before[-1:] else 0
    return [form, _known(kind, found), cue, other, assigned, dull, quoted]


def _shape(kind: str, found: str, before: str, after: str) -> list[int]:
    """Small numbers that describe a suspect; what the final classifier sees."""
    share = len(_digits(found)) / len(found)
    edge = lambda c: 0 if not c.strip() else 1 if c in "\"'" else 2 if c.isalnum() else 3
    return [KINDS.index(kind), min(3, int(4 * share)), min(4, len(found) // 10), int(found.lower() != found), edge(before[-1:]), edge(after[:1])]


SHAPE_SIZES = (len(KINDS), 4, 5, 2, 4, 4)


def _covered(text: str, start: int, end: int, taken: list[tuple[int, int]], i: int) -> bool:
    """Whether the exact spans from the ``i``-th on leave no letters or digits of a suspect but a name before them."""
    named = text[taken[i][0] - 1 : taken[i][0]] == "=" and not _DIGIT.search(text, start, taken[i][0])
    at = taken[i][0] if named else start
    while i < len(taken) and taken[i][0] < end:
        if _ALNUM.search(text, at, taken[i][0]):
            return False
        at = max(at, taken[i][1])
        i += 1
    return not _ALNUM.search(text, at, end)


def suspects(text: str, exact: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[int], list[int]]]:
    """(kind, start, end, votes, shape) of suspicious spans apart from each other.

    Those within exact spans are left out, and so are exact spans with only a
    name and an equals sign before them. A secret that holds the digits of a
    card number stays.
    """
    taken = sorted((start, end) for _, start, end in exact)
    needs = {kind: _SPELLED_AT if kind == "email" else _DIGIT for kind, _ in SUSPECTS}
    possible = {need for need in (_DIGIT, _SPELLED_AT) if need.search(text)}
    found = sorted((m.start(), -m.end(), order, kind) for order, (kind, pattern) in enumerate(SUSPECTS) if needs[kind] in possible for m in pattern.finditer(text))
    reach, i = 0, 0
    for start, minus_end, _, kind in found:
        end = -minus_end
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start < reach or i < len(taken) and taken[i][0] < end and _covered(text, start, end, taken, i):
            continue
        reach = end
        around = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 1]
        yield kind, start, end, _votes(kind, *around), _shape(kind, *around)


SUSPECT = "struct<kind:string,start:int,end:int,votes:array<int>,shape:array<int>>"
FOUND = f"exact array<struct<kind:string,start:int,end:int>>, suspects array<{SUSPECT}>"


def _find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            exact = exact_spans(text or "")
            rows.append((
                [{"kind": k, "start": a, "end": b} for k, a, b in exact],
                [{"kind": k, "start": a, "end": b, "votes": v, "shape": s} for k, a, b, v, s in suspects(text or "", exact)],
            ))
        yield pd.DataFrame(rows, columns=["exact", "suspects"])


def estimate(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern means personal data, by expectation-maximisation.

    ``votes`` has a row for each pattern, ``n`` how often it occurs. It begins
    with the majority. Labelers are taken to err independently; one that is
    silent says nothing. Two imagined votes each way keep rare ones moderate.
    """
    belief = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        weight = np.stack([n * (1 - belief), n * belief])  # by truth
        prior = (weight.sum(axis=1) + 2) / (n.sum() + 4)
        yes = (weight @ (votes == 1) + np.array([[1], [3]])) / (weight @ (votes != 0) + 4)
        scores = np.log(prior) + (votes == 1) @ np.log(yes).T + (votes == -1) @ np.log(1 - yes).T
        belief = 1 / (1 + np.exp(scores[:, 0] - scores[:, 1]))
    return belief


def _one_hot(shapes: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(shapes), 1)), *(np.eye(size)[shapes[:, i]] for i, size in enumerate(SHAPE_SIZES))])


def train(found: DataFrame) -> np.ndarray:
    """Weights of the span classifier, from the suspects of a whole corpus.

    ``found`` has a column ``suspects``. Without any, all weights are zero.
    """
    patterns = found.select(F.explode("suspects").alias("s")).groupBy("s.votes", "s.shape").count().collect()  # bounded by the patterns there are
    if not patterns:
        return np.zeros(1 + sum(SHAPE_SIZES))
    votes, shapes, n = (np.array([p[i] for p in patterns]) for i in range(3))
    belief, x = estimate(votes, n), _one_hot(shapes)
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the expected labels
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (belief - p)) - weights
        weights += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
    return weights


def _spans(exact: list, others: list, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The exact spans and the suspects that the classifier accepts, by kind, then start."""
    spans = [(s["kind"], s["start"], s["end"]) for s in exact]
    if len(others):
        accepted = _one_hot(np.array([list(s["shape"]) for s in others])) @ weights > 0
        spans += [(s["kind"], s["start"], s["end"]) for s, yes in zip(others, accepted) if yes]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    Counts and hash are those of the exact rules; ``spans`` has all spans as
    ``kind:start:end``, counted in characters, the end exclusive. A null text
    is empty and has none. Repeated rows each get a row, and texts of any
    length are read whole; only spelled-out e-mail addresses need parts of at
    most 64 characters.
    """
    find = F.pandas_udf(_find, FOUND)
    found = stored(docs.select("doc_id", find("text").alias("f")).select("doc_id", "f.*"), "pii-spans")
    weights = train(found)

    def describe(exact: pd.Series, others: pd.Series) -> pd.DataFrame:
        rows = []
        for base, more in zip(exact, others):
            own = [(s["kind"], s["start"], s["end"]) for s in base]
            rows.append((*(sum(k == kind for k, _, _ in own) for kind in BASE), hashlib.sha256(_joined(own).encode()).hexdigest(), _joined(_spans(base, more, weights))))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in BASE), "base_sha256", "spans"])

    described = F.pandas_udf(describe, ", ".join(f"n_{kind} long" for kind in BASE) + ", base_sha256 string, spans string")
    return found.select("doc_id", described("exact", "suspects").alias("d")).select("doc_id", "d.*")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[EMAIL]``.

    Of overlapping spans the outermost text is replaced once. ``n_chars``, if
    there is such a column, follows the new text. Null texts stay null, repeated
    rows stay repeated, and texts of any length are read whole.
    """
    weights = train(docs.select(F.pandas_udf(_find, FOUND)("text").alias("f")).select("f.suspects"))

    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            exact = exact_spans(text or "")
            names = ("kind", "start", "end", "votes", "shape")
            spans = _spans([dict(zip(names, s)) for s in exact], [dict(zip(names, s)) for s in suspects(text or "", exact)], weights)
            parts, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            out.append("".join(parts) + text[at:] if parts else text)
        return pd.Series(out, dtype=object)

    cleaned = docs.withColumn("text", F.pandas_udf(clean, "string")("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
