"""Reading archived Internet messages (RFC 822 with MIME parts).

Small per-message helpers over the standard library's ``email`` package;
Spark runs them per partition of the mail archive.
"""

from __future__ import annotations

import email
import email.policy
import email.utils
from collections.abc import Iterable
from datetime import timezone
from functools import lru_cache

import ahocorasick
import pandas as pd


def parse_message(raw: bytes):
    return email.message_from_bytes(bytes(raw), policy=email.policy.default)


def header_text(msg, name: str):
    value = msg.get(name)
    if value is None:
        return None
    try:
        return str(value)
    except Exception:
        return str(msg.get_all(name, [""])[0])


def sender_address(msg):
    value = header_text(msg, "From")
    if value is None:
        return None
    return email.utils.parseaddr(value)[1] or None


def subject(msg):
    value = header_text(msg, "Subject")
    return value.strip() if value is not None else None


def sent_at(msg):
    value = msg.get("Date")
    if value is None:
        return None
    try:
        dt = email.utils.parsedate_to_datetime(str(value))
    except Exception:
        return None
    if dt is None:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return pd.Timestamp(dt).tz_convert("UTC")


def sub_parts(msg):
    """Immediate sub-parts of a multipart message; none otherwise."""
    if not msg.is_multipart():
        return []
    payload = msg.get_payload()
    return payload if isinstance(payload, list) else []


def is_attachment(part) -> bool:
    return part.get_content_disposition() == "attachment"


def decoded_text(part) -> str:
    """A part's text with the transfer encoding undone and its declared
    charset applied (UTF-8 when none is declared)."""
    data = part.get_payload(decode=True)
    if data is None:
        payload = part.get_payload()
        return payload if isinstance(payload, str) else ""
    charset = part.get_content_charset() or "utf-8"
    try:
        return data.decode(charset, errors="replace")
    except LookupError:
        return data.decode("utf-8", errors="replace")


def searchable_text(msg) -> str:
    """Subject plus the text of every non-attachment text/plain or text/html
    part at any depth, lower-cased for keyword search."""
    pieces = [subject(msg) or ""]
    for part in msg.walk():
        if part.is_multipart() or is_attachment(part):
            continue
        if part.get_content_type() in ("text/plain", "text/html"):
            pieces.append(decoded_text(part))
    return "\n".join(pieces).lower()


@lru_cache(maxsize=4)
def _finder(keywords: tuple[str, ...]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for keyword in filter(None, keywords):
        finder.add_word(keyword, keyword)
    finder.make_automaton()
    return finder


def mentioned(text: str, keywords: Iterable[str]) -> set[str]:
    """Which ``keywords`` occur in ``text``, found in one pass over it however
    many they are.  An empty keyword occurs in every text."""
    finder = _finder(tuple(keywords))
    found = {keyword for _, keyword in finder.iter(text)} if len(finder) else set()
    return found | {keyword for keyword in keywords if not keyword}


def plain_body(msg):
    """First immediate text/plain sub-part of a multipart message (null when
    there is none); the whole decoded payload of a single-part message."""
    if msg.is_multipart():
        for part in sub_parts(msg):
            if part.get_content_type() == "text/plain":
                return decoded_text(part)
        return None
    return decoded_text(msg)


def attachments(msg):
    """(att_pos, filename, content_type, bytes) of the immediate sub-parts
    whose disposition is attachment, in message order."""
    out = []
    for part in sub_parts(msg):
        if not is_attachment(part):
            continue
        data = part.get_payload(decode=True)
        if data is None and part.get_content_type() == "message/rfc822":
            data = b"".join(message.as_bytes() for message in part.get_payload())
        out.append((len(out), part.get_filename(), part.get_content_type(), data if data is not None else b""))
    return out
