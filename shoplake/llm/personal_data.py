"""Find and mask personal data.

Regular expressions propose spans; validators confirm them (Luhn for card
numbers, mod-97 for bank accounts, ranges for network addresses, digit counts
for phones); words close to a span raise its score. E-mail addresses, network
addresses, cards and phones that pass their validator are always reported.
Bank accounts, access keys and other secrets are reported from a score of
``MIN_SCORE`` on.

A null or empty text has no spans. Positions count code points, ends are
exclusive. Rows are independent, so repeated rows get equal results.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import map_text, read_documents

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "key", "secret")

#: Least score of the kinds that context has to support.
MIN_SCORE = 0.6

#: How many characters before a span are searched for context words.
CONTEXT_CHARS = 40

#: Words that make a span of this kind likelier.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer|konto|compte|cuenta", re.I),
    "key": re.compile(r"key|aws|access|secret", re.I),
    "secret": re.compile(r"pass(word|wd|phrase)|token|secret|api.?key|credential", re.I),
}

#: Length of bank account numbers by country.
ACCOUNT_LENGTHS = {c: int(n) for n, countries in (x.split(":") for x in (
    "15:NO 16:BE 18:DK_FI_FO_GL_NL 19:MK_SI 20:AT_BA_EE_KZ_LT_LU_XK 21:CH_HR_LI_LV 22:BG_BH_CR_DE_GB_GE_IE_ME_RS_VA "
    "23:AE_GI_IL_IQ_TL 24:AD_CZ_ES_MD_PK_RO_SA_SE_SK_TN_VG 25:LY_PT_ST 26:IS_TR 27:FR_GR_IT_MC_MR_SM "
    "28:AL_AZ_BY_CY_DO_GT_HU_LB_PL_SV 29:BR_EG_PS_QA_UA 30:JO_KW_MU 31:MT_SC 32:LC").split()) for c in countries.split("_")}

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits does, so the look-behind changes no
# result; it keeps long runs of digits from being scanned once for each digit.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_KEY = re.compile(r"(?<![A-Za-z0-9])A(?:KIA|SIA)[A-Z0-9]{16}(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<=[=:])[\x20]?[\"']?([A-Za-z0-9+/_-]{12,})")


def luhn_valid(digits: str) -> bool:
    """Luhn checksum of a string of digits."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97_valid(account: str) -> bool:
    """Checksum of an international bank account number without spaces."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            done = m.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _accounts(text: str):
    """Account numbers with a valid checksum; words in capitals may follow without belonging to them.

    The country's length is tried first, then each end of a group from the last one back.
    """
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 4
        accounts = [(end, text[m.start(): end].replace(" ", ""))
                    for end in range(m.end(), at, -1) if end == m.end() or text[end] == " "]
        accounts.sort(key=lambda a: len(a[1]) != ACCOUNT_LENGTHS.get(m[0][:2]))
        for end, account in accounts:
            if 15 <= len(account) <= 34 and mod97_valid(account):
                yield m.start(), end
                at = end
                break


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _proposed(text: str):
    """(kind, start, end, score without context) of all spans that pass their validator."""
    for start, end in _emails(text):
        yield "email", start, end, 0.9
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end(), 0.7
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn_valid(d):
            yield "card", m.start(), m.end(), 0.8
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", m.start(), m.end(), 0.7
    for start, end in _accounts(text):
        yield "iban", start, end, 0.6
    for m in _KEY.finditer(text):
        yield "key", m.start(), m.end(), 0.6
    for m in _SECRET.finditer(text):
        if any(c.isdigit() for c in m[1]) and any(c.isalpha() for c in m[1]):
            yield "secret", m.start(1), m.end(1), 0.3


def find_spans(text: str) -> list[dict]:
    """All spans of personal data in one text, by kind and start."""
    found = []
    for kind, start, end, score in _proposed(text):
        near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = round(score + (1 - score) / 2 * bool(near), 3)
        if kind in KINDS[:4] or score >= MIN_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


def masked(text: str, spans: list[dict]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans one label stays."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            out += [text[done: s["start"]], f"[{s['kind']}]"]
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``: the spans found in each text, with kind and score."""
    def work():
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return lambda texts: {"personal_data": pa.array([find_spans(t) for t in texts], pa.list_(span))}

    return map_text(docs, f"personal_data {SPAN_TYPE}", work)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by labels such as ``[email]``; null texts stay null."""
    def work():
        return lambda texts: {"masked_text": pa.array([masked(t, find_spans(t)) for t in texts], pa.string())}

    out = map_text(docs, "masked_text string", work)
    text = F.when(F.col("text").isNotNull(), F.col("masked_text"))
    return out.withColumn("text", text).drop("masked_text")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: spans of each checked kind, a digest of those, and all spans."""
    found = find_personal_data(read_documents(spark, source_dir).select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*KINDS[:4]))
    return found.select(
        "doc_id", *[of(k).alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("personal_data")).alias("spans"))
