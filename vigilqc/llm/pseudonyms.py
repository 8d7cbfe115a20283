"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

A value found in a text is read as a number within its format (card digits, days of a
calendar, IPv4 addresses, the letters and digits of a mailbox name), permuted by a keyed
Feistel network over exactly that range, and written back in the same format. The
permutation depends on the key and the format alone, so equal values stay equal across
documents, different values stay different, and the key's holder can invert them.

Numbers are validated first: a number that passes the Luhn or IBAN check gets a pseudonym
that passes it too; dates must exist in the calendar.

Secrets are keys in a service's own format, private key blocks, and what stands after a name
such as ``password`` or ``api_key``: anything in quotes, or an unquoted value of six characters
or more with a digit. A bare hash, such as a commit id, is no secret and stays.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.llm.storage import corpus_table, plainly_named, release

KEY_CONF = "spark.vigilqc.pseudonymKey"
ROUNDS = 10
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November",
          "December")
MONTH = r"(?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sept?|september|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)\b"
#: How keys of common services begin; pseudonyms keep this part.
SERVICE_KEY = r"(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|sk-|sk_live_|xox[abprs]-|eyJ)"

FOUND = re.compile(r"""
    (?:(?i:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key)["']?[ ]{0,2}(?:=>|:=|[:=])[ ]{0,2}(?P<quote>["'])?
        |(?P<service>(?<![0-9A-Za-z_-])(?="""  + SERVICE_KEY + r"""))
        |-----BEGIN[ ][A-Z ]{0,20}PRIVATE[ ]KEY-----(?P<block>))
    (?P<secret>(?(quote)[^"'\n]{1,512}(?=(?P=quote))
        |(?(service)[A-Za-z0-9_.-]{19,2048}[A-Za-z0-9_-]
        |(?(block)[A-Za-z0-9+/=\s]{16,8192}(?=-----END)
        |(?=[^0-9\s"'()<>,;\[\]{}]{0,64}[0-9])[^\s"'()<>,;\[\]{}]{5,511}[^\s"'()<>,;\[\]{}.!?:](?![(\[]|[^\s"'()<>,;\[\]{}.!?:])))))
  | (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?=@[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z0-9]))
  | (?P<iban>(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\ ?[0-9A-Z]{4}){2,7}(?:\ ?[0-9A-Z]{1,3})?(?![0-9A-Za-z]))
  | (?P<ip>(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}
        (?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?!\.?[0-9]))
  | (?P<date>(?<![0-9/.-])(?:[0-9]{4}(?P<ymd>[/-])[0-9]{1,2}(?P=ymd)[0-9]{1,2}
        |[0-9]{1,2}(?P<dmy>[/.-])[0-9]{1,2}(?P=dmy)[0-9]{4})(?![0-9/-]))
  | (?P<card>(?<![0-9A-Za-z])(?<![0-9]-)[0-9]{4}(?P<gap>[ -])(?:[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4}|[0-9]{6}(?P=gap)[0-9]{4,5})
        (?![0-9A-Za-z]|-[0-9]))
  | (?P<number>(?<![0-9A-Za-z])\+(?:(?:1|7|44|52|91)(?:[ .-]?\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[ .-](?:[ .-]?[0-9]){10})
            |(?:27|31|33|34|41|48|61)[ .-](?:[ .-]?[0-9]){9})(?![0-9A-Za-z]|-[0-9])
        |\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9A-Za-z]|-[0-9])
        |(?<![0-9A-Za-z+])(?<![0-9][.-])(?:1[.-])?[0-9]{3}(?P<dash>[ .-])[0-9]{3}(?P=dash)[0-9]{4}(?![0-9A-Za-z]|[.-][0-9])
        |(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])
        |(?<![0-9A-Za-z+])(?<![0-9]-)[0-9]{9,19}(?![0-9A-Za-z]|-[0-9]))
  | (?P<written>(?<![0-9A-Za-z])(?:""" + MONTH + r"""\.?[ ][0-9]{1,2}(?:st|nd|rd|th)?,?
        |[0-9]{1,2}(?:st|nd|rd|th|\.)?[ ](?:of[ ])?""" + MONTH + r"""\.?,?)[ ][0-9]{4}(?![0-9A-Za-z]))
  | (?P<ip6>(?<![0-9A-Za-z:.])(?=[A-Fa-f]{0,3}[0-9])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?:::)?(?![0-9A-Za-z]|:[0-9A-Fa-f]))
""", re.X)
#: Digits in any other grouping, looked for between the values above; ends before an address or date where it can.
DIGITS = re.compile(r"""(?<![0-9A-Za-z])(?:
    (?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,4}\)[ .-]?)?[0-9](?:[ -]?[0-9]){8,18}(?![0-9A-Za-z]|[./:][0-9])
  | (?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,4}\)[ .-]?)?[0-9](?:[ -]?[0-9]){8,18}(?![0-9A-Za-z])
  | (?:\+[0-9]{1,3}[ .-]?\([0-9]{1,4}\)|\(0[0-9]{1,4}\))[ .-]?[0-9](?:[ -]?[0-9]){4,10}(?![0-9A-Za-z]))
""", re.X)
#: Characters of an IBAN by country.
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29
    ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20
    LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29
    PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
    YE30""".split()}
DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y", "%m-%d-%Y", "%d-%m-%Y")


def permuted(value: int, size: int, key: bytes, tweak: str, inverse: bool = False) -> int:
    """The place of ``value`` in a keyed permutation of ``range(size)``.

    A balanced Feistel network permutes the next even power of two; values that land
    outside the range are permuted again until they fall inside.
    """
    if size < 2:
        return value
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask, width = (1 << half) - 1, -(-half // 8)

    def mixed(i: int, part: int) -> int:
        message = f"{tweak}/{size}/{i}/".encode() + part.to_bytes(width, "big")
        blocks = b"".join(hashlib.blake2b(message, key=key, digest_size=64, salt=j.to_bytes(8, "big")).digest()
                          for j in range(-(-width // 64)))
        return int.from_bytes(blocks[:width], "big") & mask

    while True:
        left, right = value >> half, value & mask
        if inverse:
            for i in reversed(range(ROUNDS)):
                left, right = right ^ mixed(i, left), left
        else:
            for i in range(ROUNDS):
                left, right = right, left ^ mixed(i, right)
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in account + country + "00")
    return f"{98 - int(number) % 97:02d}"


def iban_size(text: str) -> int:
    """How much of ``text`` is a valid IBAN; 0 if it begins with none.

    Upper-case words may follow the account. Countries without a listed length end where
    the check passes.
    """
    places = [i for i, c in enumerate(text) if c != " "]
    plain = text.replace(" ", "")
    listed = IBAN_LENGTHS.get(plain[:2])
    for n in [listed] if listed else range(len(plain), 11, -1):
        if n <= len(plain) and iban_digits(plain[:2], plain[4:n]) == plain[2:4]:
            end = places[n - 1] + 1
            if not text[end:end + 1].strip():
                return end
    return 0


def _characters(text: str, key: bytes, kind: str, inverse: bool) -> str:
    """``text`` with its ASCII letters and digits permuted within their kinds; the rest stays."""
    sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), "")
            for c in text]
    if kind == "hex":
        sets = ["0123456789abcdef" if text == text.lower() else "0123456789ABCDEF"] * len(text)
    value, size = 0, 1
    for c, s in zip(text, sets, strict=True):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    value = permuted(value, size, key, kind + "".join(s[:1] or c for c, s in zip(text, sets, strict=True)), inverse)
    out = list(text)
    for i in reversed(range(len(text))):
        if sets[i]:
            value, place = divmod(value, len(sets[i]))
            out[i] = sets[i][place]
    return "".join(out)


def _date_shape(day: int) -> tuple[bool, bool, bool]:
    """What a pseudonym has in common with its date.

    So it fits every layout, with leading zeros or without, and a day that can't be a month
    stays one: a date has the same pseudonym in all layouts, and each can be inverted.
    """
    date = datetime.date.fromordinal(FIRST_DAY + day)
    return date.month < 10, date.day < 10, date.day > 12


def _moved_day(day: int, key: bytes, inverse: bool) -> datetime.date:
    """The pseudonym of a date, given and permuted as days since the first."""
    moved = permuted(day, LAST_DAY - FIRST_DAY + 1, key, "date", inverse)
    while _date_shape(moved) != _date_shape(day):
        moved = permuted(moved, LAST_DAY - FIRST_DAY + 1, key, "date", inverse)
    return datetime.date.fromordinal(FIRST_DAY + moved)


def _written_date(text: str, key: bytes, inverse: bool) -> str:
    """A date with its month as a word, in the same layout; months keep their length of name and case."""
    name = re.search(MONTH, text)[0]
    day, year = re.findall("[0-9]+", text)
    month = next(i for i, m in enumerate(MONTHS, 1) if m[:3].lower() == name[:3].lower())
    try:
        days = datetime.date(int(year), month, int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return text
    if not 0 <= days <= LAST_DAY - FIRST_DAY:
        return text
    moved = _moved_day(days, key, inverse)
    word = MONTHS[moved.month - 1] if name.capitalize() in MONTHS else MONTHS[moved.month - 1][:3]
    word = word.upper() if name.isupper() else word.lower() if name.islower() else word
    ending = "th" if 10 < moved.day < 14 else {1: "st", 2: "nd", 3: "rd"}.get(moved.day % 10, "th")
    number = f"{moved.day:0{len(day)}d}"
    text = re.sub(MONTH, word, text[:-4], count=1) + f"{moved.year:04d}"
    return re.sub("[0-9]{1,2}(st|nd|rd|th)?", lambda m: number + (ending if m[1] else ""), text, count=1)


def _refilled(text: str, characters: str) -> str:
    """``text`` with its letters and digits replaced in order by ``characters``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in text)


def pseudonym(kind: str, text: str, key: bytes, inverse: bool = False) -> str:
    """The pseudonym of one found value, or the value of a pseudonym.

    Only a date that does not exist and an IBAN that fails its check are returned unchanged.
    IPv6 addresses come out in their short form, whatever way they were written.
    """
    if kind == "secret":
        if service := re.match(SERVICE_KEY, text):
            return service[0] + _characters(text[service.end():], key, kind, inverse)
        return _characters(text, key, "hex" if re.fullmatch("[0-9a-f]+|[0-9A-F]+", text) else kind, inverse)
    if kind == "email":
        return _characters(text, key, kind, inverse)
    if kind == "ip":
        value = int.from_bytes(bytes(map(int, text.split("."))), "big")
        return ".".join(map(str, permuted(value, 1 << 32, key, kind, inverse).to_bytes(4, "big")))
    if kind == "ip6":
        return str(ipaddress.IPv6Address(permuted(int(ipaddress.IPv6Address(text)), 1 << 128, key, kind, inverse)))
    if kind == "written":
        return _written_date(text, key, inverse)
    if kind == "date":
        for form in DATE_FORMATS:
            try:
                day = datetime.datetime.strptime(text, form).toordinal() - FIRST_DAY
            except ValueError:
                continue
            if 0 <= day <= LAST_DAY - FIRST_DAY:
                fields = iter(re.findall("[0-9]+", _moved_day(day, key, inverse).strftime(form)))
                return re.sub("[0-9]+", lambda m: next(fields)[-len(m[0]):], text)
        return text
    plain = re.sub("[^0-9A-Za-z]", "", text)
    if kind == "iban":
        if iban_digits(plain[:2], plain[4:]) != plain[2:4]:
            return text
        account = _characters(plain[4:], key, kind, inverse)
        return _refilled(text, plain[:2] + iban_digits(plain[:2], account) + account)
    prefix = "".join(re.findall("[0-9]", m[0])) if (m := re.match(r"\+[0-9]{1,3}(?=[ .(-])", text)) else ""
    body = plain[len(prefix):]
    if not prefix and len(body) >= 12 and luhn_digit(body[:-1]) == body[-1]:
        moved = str(permuted(int(body[:-1]), 10 ** (len(body) - 1), key, "luhn", inverse)).zfill(len(body) - 1)
        return _refilled(text, moved + luhn_digit(moved))
    if prefix or len(body) < 12:
        return _refilled(text, prefix + str(permuted(int(body), 10 ** len(body), key, "number", inverse)).zfill(len(body)))
    value = int(body)
    while True:  # numbers that fail the check stay among those that fail it
        value = permuted(value, 10 ** len(body), key, "account", inverse)
        moved = str(value).zfill(len(body))
        if luhn_digit(moved[:-1]) != moved[-1]:
            return _refilled(text, moved)


def _is_address(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def personal_values(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each value in ``text``, in order.

    Formats with a grouping of their own come first, so a value is the same whatever
    numbers stand beside it; other runs of digits are taken from what lies between.
    """
    at = done = 0
    while match := FOUND.search(text, at):
        kind, (start, end) = match.lastgroup, match.span(match.lastgroup)
        if kind == "card":
            digits = re.sub("[ -]", "", match[0])
            if luhn_digit(digits[:-1]) != digits[-1]:
                at = start + 1
                continue
            kind = "number"
        if kind == "ip6" and not _is_address(match[0]):
            at = start + 1
            continue
        if kind == "iban":
            end = start + iban_size(match[0])
            if end == start:
                at = start + 1
                continue
        yield from (("number", *m.span()) for m in DIGITS.finditer(text, done, start))
        yield kind, start, end
        at = done = end
    yield from (("number", *m.span()) for m in DIGITS.finditer(text, done))


def pseudonymized(text: str | None, key: bytes) -> tuple[str | None, int]:
    """A text with its personal values replaced, and how many there were."""
    if not text or not re.search("[0-9@\"']", text):
        return text, 0
    parts, count, done = [], 0, 0
    for kind, start, end in personal_values(text):
        moved = pseudonym(kind, text[start:end], key)
        count += moved != text[start:end]
        parts += text[done:start], moved
        done = end
    return "".join(parts) + text[done:], count


def session_key(spark: SparkSession) -> bytes:
    """The key in ``spark.vigilqc.pseudonymKey``; a fresh one when it is unset.

    A fresh key links equal values within one run only, and nobody can invert it later.
    """
    configured = spark.conf.get(KEY_CONF, None)
    return hashlib.sha256(configured.encode()).digest() if configured else secrets.token_bytes(32)


def with_pseudonyms(documents: DataFrame, key: bytes, count: str | None = None) -> DataFrame:
    """``documents`` with personal values in ``text`` replaced; other columns stay as they are.

    ``count`` names an extra column for the number of replaced values. Null texts stay null.
    """

    @F.pandas_udf("text string, n int")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release()
        for texts in batches:
            yield pd.DataFrame([pseudonymized(t, key) for t in texts], columns=["text", "n"])

    plain = plainly_named(documents)
    columns = [F.col("replaced.text") if c == "text" else F.col(c) for c in plain.columns]
    extra = [F.col("replaced.n")] if count else []
    return plain.withColumn("replaced", replace("text")).select(*columns, *extra).toDF(*documents.columns, *([count] if count else []))


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms, and the number of values replaced."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(documents, session_key(spark), count="n_replaced")


def private_values_replaced(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """A corpus stage: the same documents and columns with pseudonyms in their texts."""
    return with_pseudonyms(documents, session_key(spark))
