"""Plain versions of the text-corpus operators, one text or one small table at a time."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict

SPACE = r"\x20\x09-\x0D"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def secrets(text):
    """Base spans (kind, start, end) by start, then kind."""
    found = []
    word = "".join
    either = lambda s: word(f"[{c}{c.upper()}]" if c.isalpha() else c for c in s)
    names = "|".join(map(either, ["password", "passwd", "secret", "token"])) + "|" + either("api") + "_?" + either("key")
    for m in re.finditer(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    for rank, kind, pattern, least in ((1, "access", r"AKIA[A-Z0-9]+", 20), (2, "hex", r"[0-9a-f]+", 24)):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal(text):
    """Base spans (kind, start, end) by kind, then start."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def words(text):
    return re.findall(rf"[^{SPACE}]+", text)


def statistics(text):
    """Words, characters in words, symbols, repeated lines, words in repeated windows."""
    w, lines, seen = words(text), 0, set()
    for line in text.split("\n"):
        if words(line):
            lines += line in seen
            seen.add(line)
    windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered)


def shingles(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def near_groups(rows, percent=85):
    """id: (number of shingles, smallest id of the component), from all pairs."""
    sets = {i: shingles(text or "") for i, text in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    posts = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            posts[x].append(i)
    common = Counter((a, b) for p in posts.values() for k, a in enumerate(p) for b in p[k + 1:])
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def base32_sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def license_names(text):
    """Number of words, and (first word, label) of every licence name."""
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    return len(w), sorted((i, label) for name, label in names.items() for i in range(len(w))
                          if w[i:i + len(name.split())] == name.split())


def conversation(turns):
    """Findings, cheapest edits and repaired lines of (turn, role, text) rows, by trying every edit."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, hashlib.md5((" " if x is None else x).encode()).hexdigest(),
                    " " if x is None else x) for t, r, x in turns))
    found, seen, faults = Counter(), set(), []
    for _, _, role, _, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
        found[faults[-1]] += 1
    numbers = {r[1] for r in rows if r[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    best = {}

    def cheapest(at, last):
        """(cost, audit, repaired lines) from row ``at`` on after role initial ``last``."""
        if (at, last) not in best:
            follow = "assistant" if last == "u" else "user"
            # Two new turns at once are all that can be of use.
            ways = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
            for new in (1, 2):
                roles = [follow, "assistant" if follow == "user" else "user"][:new]
                if at == len(rows) and roles[-1] == "assistant":
                    ways.append((3 * new, "I" * new, tuple(f"{r}:" for r in roles)))
                elif at < len(rows):
                    ways += [(3 * new + c, "I" * new + a, tuple(f"{r}:" for r in roles) + t) for c, a, t in edits(at, roles[-1][0])]
            best[at, last] = min(ways + (edits(at, last) if at < len(rows) else []))
        return best[at, last]

    def edits(at, last):
        _, _, role, _, text = rows[at]
        follow = "assistant" if last == "u" else "user"
        c, a, t = cheapest(at + 1, last)
        ways = [(4 + c, "D" + a, t)]
        if faults[at] not in ("blank", "duplicate"):
            more = 3 * (faults[at] == "truncated")
            if role[:1] == follow[0] or role[:1] == "s" and not last:
                c, a, t = cheapest(at + 1, role[0])
                ways.append((more + c, "K" + a, (f"{role}:{text}", *t)))
            c, a, t = cheapest(at + 1, follow[0])
            ways.append((more + 3 + c, "R" + a, (f"{follow}:{text}", *t)))
        return ways

    cost, audit, lines = cheapest(0, "")
    return (gaps, found["blank"], found["duplicate"], found["truncated"], illegal, cost, audit), "\n".join(lines)


def hard_negatives(rows, every):
    """(anchor, positive, rank, negative, both scores) from all pairs of (id, vector, label)."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, v, label in rows:
        if anchor % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in rows if i != anchor)
            for p, i, _ in [s for s in scored if s[2] == label][:5]:
                near = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
                found |= {(anchor, i, rank + 1, s[1], -p, -s[0]) for rank, s in enumerate(near)}
    return found
