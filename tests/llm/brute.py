"""Plain single-machine versions of what the operators compute, for comparison in tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def license_names(text: str | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels."""
    words = ALPHANUMERIC.findall((text or "").translate(LOWER))
    places = [(k, label) for name, label in NAMES.items() for k in range(len(words)) if words[k : k + name.count(" ") + 1] == name.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def near_duplicates(texts: dict[int, str | None], percent: int = 75) -> dict[int, tuple[int, int]]:
    """n_shingles and component_id of each document, from all pairs."""
    sets = {}
    for key, text in texts.items():
        words = tuple(NOT_SPACE.findall((text or "").translate(LOWER)))
        sets[key] = {words[k : k + 5] for k in range(len(words) - 4)} if len(words) >= 5 else {words} - {()}
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def overlap(text: str | None, items: list[tuple], length: int = 13) -> tuple:
    """n_words, n_hit, n_items, items_sha256, contaminated."""
    words = ALPHANUMERIC.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    places: dict[int, dict] = {}
    for item, passage in items:
        wanted = ALPHANUMERIC.findall((passage or "").translate(LOWER))
        size = min(length, len(wanted))
        if not size:
            continue
        if size not in places:
            places[size] = {}
            for k in range(len(words) - size + 1):
                places[size].setdefault(tuple(words[k : k + size]), []).append(k)
        for k in range(len(wanted) - size + 1):
            for at in places[size].get(tuple(wanted[k : k + size]), []):
                hit.update(range(at, at + size))
                found.add(str(item))
    return len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)


def rule_counts(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = NOT_SPACE.findall(text)
    lines = [line for line in text.split("\n") if NOT_SPACE.search(line)]
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed
    )


def url_rule(url: str | None, rules: list[tuple[str, str]]) -> tuple:
    """host, path, rule and its verdict."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path, host = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0], host.translate(LOWER)
    fits = []
    for verdict, rule in rules:
        own, folder = rule.split("/", 1)
        if (host == own or host.endswith("." + own)) and path.startswith("/" + folder):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """Root of a tree of 16 nodes to each, and for every leaf the siblings before and after it on each level."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            path.append((nodes[at // 16 * 16 : at], nodes[at + 1 : at // 16 * 16 + 16]))
        places = [at // 16 for at in places]
        nodes = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def proofs(rows: list[tuple]) -> dict[int, tuple]:
    """leaf, subroot, root, proof_sha256, folded_root and verified of rows (doc_id, source, lang, n_chars, text)."""

    def leaf(row):
        return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))

    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((row for row in rows if row[1] == source), key=lambda row: row[0]) for source in sources]
    trees = [merkle_tree([leaf(row) for row in part]) for part in parts]
    root, above = merkle_tree([subroot for subroot, _ in trees])
    out = {}
    for part, (subroot, paths), upper in zip(parts, trees, above, strict=True):
        for row, path in zip(part, paths, strict=True):
            shown = leaf((*row[:4], row[4] and row[4].translate(LOWER))) if zlib.crc32(str(row[0]).encode()) % 5 == 0 else leaf(row)
            for before, after in path + upper:
                shown = digest("".join([*before, shown, *after]))
            siblings = "".join("".join(before + after) for before, after in path + upper)
            out[row[0]] = (leaf(row), subroot, root, digest(siblings), shown, shown == root)
    return out


def alignments(texts: dict, encode_a, encode_b) -> dict:
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of each text, from all pairs of its tokens.

    The encoders return (id, bytes) for each token.
    """
    held, sides, links = Counter(), {}, {}
    for key, text in texts.items():
        whole = f" {text}".encode()
        a, b = (encode_a(f" {text}"), encode_b(text)) if text else ([], [])
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        sides[key] = placed = []
        for side in (a, b):
            ends = np.cumsum([len(x) for _, x in side], dtype=int).tolist()
            placed.append([(k, end - len(x), end) for (k, x), end in zip(side, ends, strict=True)])
        links[key] = [(x, y) for x, s, e in placed[0] for y, t, f in placed[1] if s < f and t < e]
        held.update(set(links[key]))
    most = Counter()
    for (x, _), count in held.items():
        most[x] = max(most[x], count)
    out = {}
    for key, (a, b) in sides.items():
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(k) for k, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *ends], ends)]
        found = [held[x] for x in links[key]]
        best = sum(held[x] == most[x[0]] for x in links[key])
        out[key] = (len(a), len(b), len(groups), len(found), best, sum(found), digest(";".join(groups)) if groups else "")
    return out
