"""Fallback parser for the few page bodies that Spark's JSON parser would reject or parse with precision loss.

Splits a body into records of any size or nesting depth. Each record is normalized into a form that Spark
parses exactly and that has the same validation result as the original. The original text is also retained.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import suppress

# No record schema is nested deeper than this.
_MAX_RECORD_DEPTH = 8
_MAX_KEY_LENGTH = 4096
# Number of digits that validation retains on each side of the decimal point.
_MAX_DIGITS_PER_PART = 19

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"(?P<sign>-?)(?P<whole>0|[1-9][0-9]*+)(?:\.(?P<fraction>[0-9]++))?(?:[eE](?P<exponent>[+-]?[0-9]++))?"
_TOKEN = re.compile(rf"[ \t\r\n]*+({_STRING}|{_NUMBER}|true|false|null|[][{{}}:,]|\Z)")
_STRING_OR_NUMBER = re.compile(
    rf"(?P<string>{_STRING})(?P<colon>[ \t\r\n]*+:)?|{_NUMBER}"
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}

Path = tuple[str | int, ...]


def read_body(body: str | None) -> dict[str, object] | None:
    """Return a page's normalized ``records`` and raw ``total``, or None if the JSON is invalid or has no data array.

    For each modified record, ``verbatim`` maps the paths within it, such as "" and
    ".genres.0.id", to their original text.
    """
    page, total, records, spans, pending_total = None, None, [], [], None
    try:
        # Most of these bodies are just truncated, which the standard library parser detects much faster.
        with suppress(RecursionError):
            json.loads(
                body or "", parse_int=len, parse_float=len, object_pairs_hook=len
            )
        for path, start, end in _iter_value_spans(body, 2 + _MAX_RECORD_DEPTH):
            if path[:1] == ("data",) and len(path) > 1:
                spans.append((path[2:], start, end))
                if len(path) == 2:
                    records.append(_rewrite_record(body, spans))
                    spans = []
            elif path == ("data",):
                page, records = records if body[start] == "[" else None, []
            elif path == ("pagination", "total"):
                pending_total = body[start:end]
            elif path == ("pagination",):
                total, pending_total = pending_total, None
    except ValueError:
        return None
    if page is None:
        return None
    return {
        "records": [text for text, _ in page],
        "verbatim": [verbatim for _, verbatim in page],
        "total": total,
    }


def _tokenize(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each token with its start and end offsets, then empty tokens indefinitely at the end of input."""
    position = 0
    while match := _TOKEN.match(text, position):
        position = match.end()
        yield match[1], match.start(1), position
    raise ValueError(f"no JSON at {position}")


def _iter_value_spans(text: str, max_depth: int) -> Iterator[tuple[Path, int, int]]:
    """Yield (path, start, end) for each value up to ``max_depth``, in post-order. Raise ValueError on invalid JSON."""
    tokens = _tokenize(text)
    path = []
    bracket_stack = []
    token, start, end = next(tokens)
    while True:
        if bracket_stack and text[bracket_stack[-1]] == "{":
            if not token.startswith('"') or next(tokens)[0] != ":":
                raise ValueError(f"no key at {start}")
            path[-1], (token, start, end) = json.loads(token), next(tokens)
        elif bracket_stack:
            path[-1] += 1
        if token in _CLOSING_BRACKETS:
            lookahead = next(tokens)
            if lookahead[0] != _CLOSING_BRACKETS[token]:
                bracket_stack.append(start)
                path.append(-1)
                token, start, end = lookahead
                continue
            end = lookahead[2]
        elif token in ("]", "}", ":", ",", ""):
            raise ValueError(f"no value at {start}")
        while True:
            if len(path) <= max_depth:
                yield tuple(path), start, end
            token, _, end = next(tokens)
            if not bracket_stack and not token:
                return
            if bracket_stack and token == ",":
                break
            if not bracket_stack or token != _CLOSING_BRACKETS[text[bracket_stack[-1]]]:
                raise ValueError(f"unexpected text before {end}")
            start = bracket_stack.pop()
            path.pop()
        token, start, end = next(tokens)


def _rewrite_record(
    body: str, spans: list[tuple[Path, int, int]]
) -> tuple[str, list[tuple[str, str]] | None]:
    _, record_start, record_end = spans[-1]
    segments, position = [], record_start
    for path, start, end in spans:
        if len(path) == _MAX_RECORD_DEPTH and body[start] in _CLOSING_BRACKETS:
            segments.append(body[position : start + 1])
            position = end - 1
    rewritten = _STRING_OR_NUMBER.sub(
        _normalize_token, "".join(segments) + body[position:record_end]
    )
    if (
        rewritten == body[record_start:record_end]
        and record_end - record_start < _MAX_KEY_LENGTH
    ):
        return rewritten, None
    named_spans = [
        (path, start, end)
        for path, start, end in spans
        if all(re.fullmatch(r"\w+", str(key)) for key in path)
    ]
    return rewritten, list(
        {
            "".join(f".{key}" for key in path): body[start:end]
            for path, start, end in named_spans
        }.items()
    )


def _normalize_token(token: re.Match) -> str:
    """Rewrite a number as at most 38 digits without an exponent, or truncate a long key. Other strings are unchanged.

    Excess fractional digits are replaced by a trailing 1 and overflows are clamped to the maximum
    magnitude, so rounding never turns a value into an integer or moves it into a valid range.
    """
    if token["string"]:
        is_long_key = token["colon"] and len(token[0]) > _MAX_KEY_LENGTH
        return (
            json.dumps(json.loads(token["string"])[:_MAX_KEY_LENGTH]) + ":"
            if is_long_key
            else token[0]
        )
    if not token["exponent"] and len(token[0]) <= 2 * _MAX_DIGITS_PER_PART:
        return token[0]
    fraction = token["fraction"] or ""
    digits = (token["whole"] + fraction).lstrip("0")
    decimal_position = len(digits) - len(fraction) + float(token["exponent"] or 0)
    if not digits:
        return "0"
    if decimal_position > _MAX_DIGITS_PER_PART:
        return token["sign"] + "9" * _MAX_DIGITS_PER_PART
    aligned = (
        "0"
        * int(min(_MAX_DIGITS_PER_PART - decimal_position, 2 * _MAX_DIGITS_PER_PART))
        + digits.rstrip("0")
    ).ljust(_MAX_DIGITS_PER_PART + 1, "0")
    if len(aligned) > 2 * _MAX_DIGITS_PER_PART:
        aligned = aligned[: 2 * _MAX_DIGITS_PER_PART - 1] + "1"
    return f"{token['sign']}{int(aligned[:_MAX_DIGITS_PER_PART])}.{aligned[_MAX_DIGITS_PER_PART:]}"
