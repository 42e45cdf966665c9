"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts, ends = (
        sorted(p for p in positions if p + step not in positions) for step in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends)]


def match_site_rule(
    url: str | None, rules: list[tuple]
) -> tuple[str, str, str | None, str | None]:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (h + p, v)
        for h, p, v, _ in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def compute_mixing_targets(
    sizes: list[int], weights: list[float], volume: float, epochs: float
) -> list[float]:
    capped: set[int] = set()
    while True:
        remaining = volume * sum(sizes) - sum(epochs * sizes[i] for i in capped)
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [
            epochs * sizes[i] if i in capped else remaining * w / uncapped_weight
            for i, w in enumerate(weights)
        ]
        over_cap = {i for i, target in enumerate(targets) if target > epochs * sizes[i]}
        if not over_cap:
            return targets
        capped |= over_cap


def without_repeats(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[bytes, list]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        windows = [
            raw[start : start + length] for start in range(len(raw) - length + 1)
        ]
        removed = {
            p
            for start, window in enumerate(windows)
            if window in seen
            for p in range(start, start + length)
        }
        result[doc_id] = bytes(
            byte for pos, byte in enumerate(raw) if pos not in removed
        ), positions_to_spans(removed)
        seen.update(windows)
    return result


def contamination(
    texts: list, items: list[tuple], window: int
) -> list[tuple[int, list, list]]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or "")))

    ids_by_ngram: dict[tuple, set] = {}
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            ids_by_ngram.setdefault(item_tokens[start : start + window], set()).update(
                [] if item_id is None else [str(item_id)]
            )
    result = []
    for tokens in map(tokenize, texts):
        candidates = (
            (s, n)
            for n in {len(ngram) for ngram in ids_by_ngram}
            for s in range(len(tokens) - n + 1)
        )
        hits = [
            (start, n)
            for start, n in candidates
            if tokens[start : start + n] in ids_by_ngram
        ]
        positions = {p for start, n in hits for p in range(start, start + n)}
        result.append(
            (
                len(tokens),
                positions_to_spans(positions),
                sorted({k for s, n in hits for k in ids_by_ngram[tokens[s : s + n]]}),
            )
        )
    return result


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def jump_hash(key: int, n_shards: int) -> int:
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_similar_pairs(
    texts: dict[int, str | None], width: int, threshold: Fraction
) -> tuple[dict[int, set], list]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = tuple(words(lower(text or "")))
        shingle_sets[doc_id] = {
            tokens[start : start + width]
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    def is_similar(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return 0 < threshold * max_size <= min_size and len(
            left & right
        ) >= threshold * len(left | right)

    return shingle_sets, [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def find_similarity_components(
    texts: dict[int, str | None], width: int, threshold: Fraction
) -> dict[int, tuple[int, int]]:
    shingle_sets, edges = find_similar_pairs(texts, width, threshold)
    labels = components(list(shingle_sets), edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    }


def find_repeated_positions(tokens: list[str], length: int) -> set[int]:
    windows = [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]
    counts = Counter(windows)
    return {
        p
        for start, window in enumerate(windows)
        if counts[window] > 1
        for p in range(start, start + length)
    }


def base_measures(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(find_repeated_positions(tokens, 8)),
    )
