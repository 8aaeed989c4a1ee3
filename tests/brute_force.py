"""Brute-force Python statements of the parsing and scoring rules, used as
independent checks in tests.  They run on the driver over small inputs."""

from __future__ import annotations

import json
import re

import numpy as np

ASCII_WS = " \t\n\r\x0b\x0c"
BOOK_ID = re.compile(r"[0-9]{1,10}")


def parse_line(value: str) -> dict:
    text = value[1:] if value.startswith("﻿") else value
    text = text.strip(ASCII_WS)
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {"ok": False, "user_id": None, "book_id": None, "review_id": None, "is_read": None, "rating": None}

    def text_of(v):
        return v if isinstance(v, str) else None

    b = obj.get("book_id")
    if isinstance(b, str):
        book = b
    elif isinstance(b, int) and not isinstance(b, bool):
        book = str(b)
    elif isinstance(b, float):
        book = repr(b)
    else:
        book = None
    r = obj.get("rating")
    rating = float(r) if isinstance(r, (int, float)) and not isinstance(r, bool) else None
    return {
        "ok": True,
        "user_id": text_of(obj.get("user_id")),
        "book_id": book,
        "review_id": text_of(obj.get("review_id")),
        "is_read": obj.get("is_read") is True,
        "rating": rating,
    }


def book_item_id(book: str | None) -> int | None:
    if book is None:
        return None
    t = book.strip(ASCII_WS)
    if not BOOK_ID.fullmatch(t):
        return None
    v = int(t)
    return v if v < 2**31 else None


def classify_line(value: str) -> tuple[dict, str | None]:
    p = parse_line(value)
    if not p["ok"]:
        return p, "not_json_object"
    if p["user_id"] is None:
        return p, "missing_user_id"
    if p["is_read"] and book_item_id(p["book_id"]) is None:
        return p, "bad_book_id"
    if p["is_read"] and p["rating"] is None:
        return p, "missing_rating"
    return p, None


def _int_id(v, max_digits=19):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(rf"[0-9]{{1,{max_digits}}}", v):
        n = int(v)
        return n if n < 2**63 else None
    return None


def decode_record(key: bytes | None, value: bytes | None) -> tuple[str | None, dict | None]:
    """(reject reason or None, decoded fields)."""
    if key is not None:
        try:
            key_text = key.decode("utf-8")
        except UnicodeDecodeError:
            return "bad_key", None
    else:
        key_text = "NO_KEY"
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    user = _int_id(obj.get("userId"))
    if user is None:
        return "bad_user_id", None
    history = []
    raw = obj.get("history")
    if isinstance(raw, list):
        for e in raw:
            if not isinstance(e, dict):
                continue
            i = _int_id(e.get("id"))
            r = e.get("rating")
            if i is None or not isinstance(r, (int, float)) or isinstance(r, bool):
                continue
            history.append((i, float(r)))
    return None, {"key": key_text, "user_idx": user, "history": history}


def top_n(vector: np.ndarray, book_ids: np.ndarray, matrix: np.ndarray, n: int) -> list[tuple[int, float]]:
    scores = matrix.astype(np.float64) @ vector.astype(np.float64)
    order = sorted(range(len(book_ids)), key=lambda j: (-scores[j], book_ids[j]))[:n]
    return [(int(book_ids[j]), float(scores[j])) for j in order]
