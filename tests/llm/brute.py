"""Plain versions of the corpus operators for small inputs."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(ids, linked):
    """The smallest id that each id reaches, given a set of linked pairs."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingle_groups(texts, length, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + length]) for k in range(max(len(words) - length + 1, 1))} if words else set()
    ids = sorted(sets)
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = smallest_reachable(ids, linked)
    return {i: (len(sets[i]), groups[i]) for i in ids}


def without_repeats(texts, window):
    words = {i: WORD.findall(t or "") for i, t in sorted(texts.items())}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def boilerplate_lines(texts, needed, leading, min_words):
    """Lines ``(doc, line number)`` whose template an earlier document holds, for templates in ``needed(size)`` documents."""
    variants, at = {}, {}
    for i, text in texts.items():
        for k, line in enumerate((text or "").split("\n")):
            words = tuple(line.split())
            masked = tuple("*" if re.search("[0-9]", w) else w for w in words)
            if len(words) >= min_words and 2 * masked.count("*") <= len(words):
                words = masked
            if words:
                variants.setdefault(words, set()).add(i)
                at[i, k] = words
    support, total = {}, {}
    for words, docs in variants.items():
        leaf = len(words), words[:leading]
        total[leaf] = total.get(leaf, 0) + len(docs)
        for k, w in enumerate(words):
            place = (len(words), words[:leading], k, w)
            support[place] = support.get(place, 0) + len(docs)
    templates, documents = {}, {}
    for words, docs in variants.items():
        n = len(words)
        templates[words] = {words}
        counts = [0 if w == "*" else support[n, words[:leading], k, w] for k, w in enumerate(words)]
        most = total[n, words[:leading]]
        bounds = [needed(n) * 2**k for k in range(40)] if n >= min_words and most >= needed(n) else []
        for bound in [b for b in bounds if b <= most] + [most] * bool(bounds):
            template = tuple(w if c >= bound else "*" for w, c in zip(words, counts))
            varying = template.count("*") - words.count("*")
            if 2 * template.count("*") <= n and varying <= max(1, (n - leading) // 2):
                templates[words].add((words[:leading], template))
        for t in templates[words]:
            documents.setdefault(t, set()).update(docs)
    first = {words: min((min(documents[t]) for t in ts if len(documents[t]) >= needed(len(words))), default=None) for words, ts in templates.items()}
    return {(i, k) for (i, k), words in at.items() if first[words] is not None and i > first[words]}
