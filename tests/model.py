"""A plain-Python model of the record rules, used as the expected side of tests.

It is written independently of the Spark expressions: loops and string
methods over one record at a time.
"""

import html
import re
from datetime import datetime, timedelta, timezone

WS = " \t\r\n\x0b\x0c"


def parse_lines(lines):
    fields, bad = [], False
    for line in lines:
        if line[:1] in (" ", "\t"):
            if fields:
                name, value = fields[-1]
                fields[-1] = (name, (value + " " + line.strip(WS)).strip(WS))
            else:
                bad = True
            continue
        if ":" in line:
            name, value = line.split(":", 1)
            if name.strip(WS):
                fields.append((name.strip(WS), value.strip(WS)))
                continue
        bad = True
    return fields, bad


def group(fields, lower=False):
    out, spelled = {}, {}
    for name, value in fields:
        key = spelled.setdefault(name.lower(), name.lower() if lower else name)
        out.setdefault(key, []).append(value)
    return out


def first(fields, name):
    for n, v in fields:
        if n.lower() == name.lower():
            return v
    return None


DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?Z")


def parse_date(text):
    if text is None:
        return None
    m = DATE.fullmatch(text)
    if not m:
        return None
    try:
        base = datetime(*[int(g) for g in m.groups()[:6]], tzinfo=timezone.utc)
    except ValueError:
        return None
    ms = int(((m.group(7) or "") + "000")[:3])
    return base + timedelta(milliseconds=ms)


def unbracket(v):
    if v is not None and len(v) >= 2 and v.startswith("<") and v.endswith(">"):
        return v[1:-1]
    return v


def reason(version, lines):
    fields, bad = parse_lines(lines)
    if version not in ("WARC/1.0", "WARC/1.1"):
        return "bad_version"
    if bad:
        return "bad_header_line"
    for name, r in (("WARC-Record-ID", "missing_id"), ("WARC-Type", "missing_type"), ("WARC-Date", "missing_date")):
        if first(fields, name) is None:
            return r
    if parse_date(first(fields, "WARC-Date")) is None:
        return "bad_date"
    return None


CHUNK = re.compile(rb"[ \t]*([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def dechunk(data):
    if not CHUNK.match(data):
        return data
    out = b""
    while (m := CHUNK.match(data)) and int(m[1], 16):
        size = int(m[1], 16)
        out += data[m.end():m.end() + size]
        data = data[m.end() + size + 2:]
    return out


RESPONSE = re.compile(r"HTTP/\d\.\d \d{3}( [^\r\n]*)?")
REQUEST = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+ [^ ]+ HTTP/\d\.\d")


def http(block, tolerant=False):
    end = block.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = block[:end].decode("utf-8", "replace").split("\r\n")
    ok = RESPONSE.fullmatch(lines[0]) or (tolerant and REQUEST.fullmatch(lines[0]))
    if not ok:
        return None
    fields, _ = parse_lines(lines[1:])
    payload = block[end + 4:]
    te = [v for n, v in fields if n.lower() == "transfer-encoding"]
    if any("chunked" in v.lower() for v in te):
        payload = dechunk(payload)
    return first(fields, "Content-Type"), group(fields), payload.decode("utf-8", "replace")


def scan_row(rec, lenient=False, tolerant=False):
    """The record as a dict of all known columns, or None when strict reading rejects it."""
    if tolerant:
        lenient = True
    if not lenient and reason(rec["warc_version"], rec["header_lines"]) is not None:
        return None
    fields, _ = parse_lines(rec["header_lines"])
    block = bytes(rec["block"])
    row = {
        "warcId": unbracket(first(fields, "WARC-Record-ID")),
        "warcType": first(fields, "WARC-Type"),
        "warcTargetUri": unbracket(first(fields, "WARC-Target-URI")),
        "warcDate": parse_date(first(fields, "WARC-Date")),
        "warcContentType": first(fields, "Content-Type"),
        "warcHeaders": group(fields),
        "warcBody": block.decode("utf-8", "replace"),
    }
    ctype = (row["warcContentType"] or "").lower()
    applies = ctype.startswith("application/http") and (tolerant or row["warcType"] == "response")
    parsed = http(block, tolerant) if applies else None
    row["httpContentType"], row["httpHeaders"], row["httpBody"] = parsed if parsed else (None, None, None)
    return row


def title(body):
    if body is None:
        return None
    low = body.lower()
    pos = 0
    while True:
        cands = [(low.find(tok, pos), tok) for tok in ("<!--", "<script", "<title")]
        cands = [(i, t) for i, t in cands if i >= 0]
        if not cands:
            return ""
        i, tok = min(cands)
        if tok == "<!--":
            e = low.find("-->", i + 4)
            pos = len(low) if e < 0 else e + 3
            continue
        after = low[i + len(tok):i + len(tok) + 1]
        if after not in ("", ">") and not after.isspace():
            pos = i + 1
            continue
        gt = low.find(">", i)
        if gt < 0:
            pos = i + 1
            continue
        close_tag = "</script" if tok == "<script" else "</title"
        c = re.compile(re.escape(close_tag) + r"\s*>").search(low, gt + 1)
        if tok == "<script":
            pos = len(low) if c is None else c.end()
            continue
        inner = body[gt + 1:(c.start() if c else len(body))]
        text = html.unescape(inner)
        return re.sub(r"[ \t\r\n]+", " ", text).strip(" ")


def framed(row) -> bytes:
    head = "".join(f"{line}\r\n" for line in [row.warc_version, *row.header_lines])
    return f"{head}\r\n".encode() + bytes(row.block) + b"\r\n\r\n"
