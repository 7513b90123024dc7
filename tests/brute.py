"""Plain-Python restatements of the job rules, used as brute-force expectations."""

from __future__ import annotations

import calendar
import datetime as dt
import re
import unicodedata

FOLD = str.maketrans("çãáàâéêíóôú", "caaaaeeioou")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
TIME_FORMS = re.compile(
    r"(?:([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})|([0-9]{4})-([0-9]{2})-([0-9]{2}))(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?"
)
COUNT_LAYOUT = ["almox", "endereco", "item_id", "descricao", "qtd_wms", "qtd_fisico", "qtd_dif", "lote", "situacao", "colaborador", "data_contagem"]


def fold(text):
    return text.strip().lower().translate(FOLD)


def slugify_text(text):
    plain = unicodedata.normalize("NFKD", text.strip().lower()).encode("ascii", "ignore").decode()
    return "_".join(re.findall("[a-z0-9]+", plain))


def ptbr(text):
    if text is None:
        return None
    s = text.strip()
    if "." in s and "," in s:
        s = s.replace(".", "").replace(",", ".")
    elif "," in s:
        s = s.replace(",", ".")
    return float(s) if DECIMAL.fullmatch(s) else None


def dayfirst(text):
    if text is None:
        return None
    m = TIME_FORMS.fullmatch(text.strip())
    if not m:
        return None
    g = m.groups()
    if g[0] is not None:
        d, mo, y = int(g[0]), int(g[1]), int(g[2])
    else:
        y, mo, d = int(g[3]), int(g[4]), int(g[5])
    h, mi, s = int(g[6] or 0), int(g[7] or 0), int(g[8] or 0)
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def months_back(day: dt.date, n: int) -> dt.date:
    y, m = divmod(day.year * 12 + day.month - 1 - n, 12)
    m += 1
    return dt.date(y, m, min(day.day, calendar.monthrange(y, m)[1]))


def find_header(rows: dict[int, list]) -> int | None:
    for r in sorted(k for k in rows if k < 30):
        folded = [fold(c) for c in rows[r] if c is not None]
        if "item" in folded and "descricao" in folded:
            return r
    return None


def workbook_rows(rows: dict[int, list]) -> list[tuple[int, dict]]:
    """Count rows of one grid file as (row_no, {layout column: text})."""
    h = find_header(rows)
    if h is None:
        return []
    header = rows[h]
    data = {r: c for r, c in rows.items() if r > h}
    filled = set()
    for cells in data.values():
        filled |= {i for i, v in enumerate(cells) if v is not None}
    positions: dict[str, int] = {}
    for i, raw in enumerate(header):
        if raw is None or raw == "" or raw.lower().startswith("unnamed") or i not in filled:
            continue
        slug = slugify_text(raw)
        name = "item_id" if slug == "item" else slug
        if name and name not in positions:
            positions[name] = i
    out = []
    for r, cells in sorted(data.items()):
        if not any(v is not None for v in cells):
            continue
        out.append((r, {c: (cells[positions[c]] if c in positions and positions[c] < len(cells) else None) for c in COUNT_LAYOUT}))
    return out


def clean(rows: list[tuple]) -> list[tuple]:
    """rows: (k1, k2, {layout: text}) -> typed and windowed tuples."""
    parsed = [(k1, k2, v, dayfirst(v["data_contagem"])) for k1, k2, v in rows]
    parsed = [p for p in parsed if p[3] is not None]
    if not parsed:
        return []
    top = max(p[3] for p in parsed)
    cut = dt.datetime.combine(months_back(top.date(), 12), dt.time())
    out = []
    for k1, k2, v, ts in parsed:
        if ts < cut:
            continue
        out.append((k1, k2, v["almox"], v["endereco"], v["item_id"], v["descricao"], ptbr(v["qtd_wms"]), ptbr(v["qtd_fisico"]),
                    ptbr(v["qtd_dif"]), v["lote"], v["situacao"], v["colaborador"], ts, v["data_contagem"]))
    return out
