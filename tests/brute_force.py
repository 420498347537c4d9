"""Pure Python reference implementations of the operators, on ``(user, item, rating, ts)`` rows."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from zoneinfo import ZoneInfo

import numpy as np


def to_utc_datetime(ts):
    return datetime(1970, 1, 1) + timedelta(seconds=ts)


LEVELS = {
    "user": lambda row: row[0],
    "item": lambda row: row[1],
    "genres": lambda row: row[4],
    "date": lambda row: to_utc_datetime(row[3]).date(),
    "year": lambda row: to_utc_datetime(row[3]).year,
    "month": lambda row: to_utc_datetime(row[3]).month,
    "week": lambda row: to_utc_datetime(row[3]).timetuple().tm_yday // 7 + 1,
    "weekday": lambda row: to_utc_datetime(row[3]).isoweekday() % 7 + 1,
    "hour": lambda row: to_utc_datetime(row[3]).hour,
    "eastern_hour": lambda row: datetime.fromtimestamp(
        row[3], ZoneInfo("America/New_York")
    ).hour,
}


def mean_rating(rows):
    return sum(row[2] for row in rows) / len(rows)


def stratified_sample(rows, seed, fraction=Fraction(1, 10), identity=(0, 1, 3)):
    """Return each row with its stratum and a sampled flag appended."""
    q = np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75])
    strata = defaultdict(list)
    for row in rows:
        strata[sum(bool(row[2] > q[i] > q[i - 1]) for i in (1, 2, 3))].append(row)

    def sort_key(row):
        hash_input = "|".join(map(str, [seed, *(row[index] for index in identity)]))
        return hashlib.md5(hash_input.encode()).hexdigest(), row[2]

    return [
        (*row, stratum, rank < math.ceil(len(members) * fraction))
        for stratum, members in strata.items()
        for rank, row in enumerate(sorted(members, key=sort_key))
    ]


def split(rows, seed, factors, **sample_kwargs):
    """Split rows into unsampled, holdout and cold-start sets.

    A sampled row is held out only if all its factor levels appear in the unsampled rows.
    """
    flagged = stratified_sample(rows, seed, **sample_kwargs)
    unsampled = [row[:-2] for row in flagged if not row[-1]]
    known = {factor: set(map(LEVELS[factor], unsampled)) for factor in factors}
    holdout, cold_start = [], []
    for row in (row[:-2] for row in flagged if row[-1]):
        (
            holdout if all(LEVELS[f](row) in known[f] for f in factors) else cold_start
        ).append(row)
    return unsampled, holdout, cold_start


def study_splits(rows):
    """Return the dev, validation, train and test splits."""
    unsampled, validation, cold_start = split(rows, 1, ["user", "item"])
    train, test, _ = split(unsampled + cold_start, 10221, ["user", "item", "date"])
    return unsampled + cold_start, validation, train, test


class ReferenceModel:
    def __init__(self, rows, factors=(), lam=5.0, mean_of=None):
        self.rows = rows
        self.lam = lam
        self.mu = mean_rating(mean_of or rows)
        self.effects = {}
        for factor in factors:
            self.refit(factor)

    def refit(self, factor):
        """Fit a factor on the other factors' residuals and return the largest effect change."""
        old = self.effects.pop(factor, {})
        residuals = defaultdict(list)
        for row in self.rows:
            residuals[LEVELS[factor](row)].append(row[2] - self.predict(row))
        new = {
            level: sum(values) / (len(values) + self.lam)
            for level, values in residuals.items()
        }
        self.effects[factor] = new
        return max(abs(effect - old.get(level, 0)) for level, effect in new.items())

    def predict(self, row):
        return self.mu + sum(e.get(LEVELS[f](row), 0) for f, e in self.effects.items())

    def rmse(self, rows):
        return math.sqrt(
            sum((row[2] - self.predict(row)) ** 2 for row in rows) / len(rows)
        )


def k_core(rows, min_degree):
    edges = {row[:2] for row in rows}
    while True:
        users, items = Counter(u for u, _ in edges), Counter(i for _, i in edges)
        remaining = {(u, i) for u, i in edges if min(users[u], items[i]) >= min_degree}
        if remaining == edges:
            return [(u, i, users[u], items[i]) for u, i in edges]
        edges = remaining


def components(rows):
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for row in rows:
        parents[find_root(("user", row[0]))] = find_root(("item", row[1]))
    groups = defaultdict(list)
    for row in rows:
        groups[find_root(("user", row[0]))].append(row)
    summaries = []
    for members in groups.values():
        users = {row[0] for row in members}
        items = {row[1] for row in members}
        summaries.append(
            (min(items), len(users), len(items), len(members), mean_rating(members))
        )
    return summaries


def correlations(rows, min_common):
    """Return ``(n_common, r)`` per ordered item pair whose latest ratings can be correlated."""
    ratings = defaultdict(dict)
    for user, item, rating, _ in sorted(rows, key=lambda row: (row[3], row[2])):
        ratings[item][user] = rating
    result = {}
    for a, b in ((a, b) for a in ratings for b in ratings if a != b):
        users = list(ratings[a].keys() & ratings[b].keys())
        x = [ratings[a][user] for user in users]
        y = [ratings[b][user] for user in users]
        if len(users) >= min_common and len(set(x)) > 1 and len(set(y)) > 1:
            result[a, b] = len(users), float(np.corrcoef(x, y)[0, 1])
    return result
