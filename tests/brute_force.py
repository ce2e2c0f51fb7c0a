"""Brute-force reference implementations of the computations that have no SQL definition."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np


def poisson_win_draw_probabilities(mean, other_mean):
    """Return P(X > Y) and P(X = Y) for independent Poisson variables with the given means."""
    scores = range(int(2 * max(mean, other_mean)) + 60)

    def poisson_pmf(rate):
        if rate == 0:
            return np.array([score == 0 for score in scores], dtype=float)
        masses = np.exp(
            [k * math.log(rate) - rate - math.lgamma(k + 1) for k in scores]
        )
        return masses / masses.sum()

    pmf = poisson_pmf(mean)
    other_pmf = poisson_pmf(other_mean)
    return float(pmf @ (other_pmf.cumsum() - other_pmf)), float(pmf @ other_pmf)


def connected_components(edges):
    """Return the node set of each connected component, ignoring self-loops and null endpoints."""
    components = []
    for edge in map(set, edges):
        if len(edge) == 2 and None not in edge:
            disjoint = [nodes for nodes in components if not nodes & edge]
            components = [
                *disjoint,
                edge.union(*[nodes for nodes in components if nodes & edge]),
            ]
    return {frozenset(nodes) for nodes in components}


def pagerank(edges, iterations=20, damping=0.85):
    """Return (node, incoming weight, outgoing weight, PageRank score) rows."""
    weight_in, weight_out = Counter(), Counter()
    for source, target, weight in edges:
        weight_out[source] += weight
        weight_in[target] += weight
    nodes = {*weight_in, *weight_out}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not weight_out[node])
        received = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            received[target] += scores[source] * weight / weight_out[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * received[node]
            for node in nodes
        }
    return [(node, weight_in[node], weight_out[node], scores[node]) for node in nodes]


def trigram_similarity(name, other_name):
    trigrams, other_trigrams = (
        {lowered[i : i + 3] for i in range(len(lowered) - 2)}
        for lowered in (
            name.encode().lower().decode(),
            other_name.encode().lower().decode(),
        )
    )
    return len(trigrams & other_trigrams) / max(len(trigrams | other_trigrams), 1)


def elo_ratings(matches):
    """Return each match's ID, teams, pre-match ratings, expected score and post-match ratings."""
    ratings, rows = defaultdict(lambda: 1500.0), []
    for match in sorted(
        matches, key=lambda match: (match.game_datetime, match.match_id)
    ):
        home, away = match.home_team, match.away_team
        before = ratings[home], ratings[away]
        expected_score = 1 / (1 + 10 ** ((before[1] - before[0] - 60) / 400))
        margin = match.home_team_goals - match.away_team_goals
        delta = 20 * ((1 if margin > 0 else 0.5 if margin == 0 else 0) - expected_score)
        after = ratings[home], ratings[away] = before[0] + delta, before[1] - delta
        rows.append((match.match_id, home, away, *before, expected_score, *after))
    return rows


def mean_goals(matches):
    return np.mean(
        [(m.home_team_goals, m.away_team_goals) for m in matches], axis=0
    ).tolist()


def team_strengths(matches, iterations=20):
    """Return (league, season, team, matches played, attack, defence) rows."""
    rows = []
    for league_season in {(match.league, match.season) for match in matches}:
        games = [
            match for match in matches if (match.league, match.season) == league_season
        ]
        home_mean, away_mean = mean_goals(games)
        team_games = defaultdict(list)
        for game in games:
            home = (game.home_team_goals, home_mean)
            away = (game.away_team_goals, away_mean)
            team_games[game.home_team].append((game.away_team, home, away))
            team_games[game.away_team].append((game.home_team, away, home))
        attack, defence = dict.fromkeys(team_games, 1.0), dict.fromkeys(team_games, 1.0)
        for _ in range(iterations):
            for goals_idx, strength, opp_strength in (
                (1, attack, defence),
                (2, defence, attack),
            ):
                for team, played in team_games.items():
                    expected = sum(g[goals_idx][1] * opp_strength[g[0]] for g in played)
                    strength[team] = (1 + sum(g[goals_idx][0] for g in played)) / (
                        1 + expected
                    )
        rows += [
            (*league_season, t, len(team_games[t]), attack[t], defence[t])
            for t in team_games
        ]
    return rows


def power_ratings(matches):
    """Return each team's match count and rating by solving the dense normal equations."""
    with_xg = [m for m in matches if None not in (m.home_team_xg, m.away_team_xg)]
    teams = sorted({team for m in with_xg for team in (m.home_team, m.away_team)})
    design = np.array(
        [[(m.home_team == t) - (m.away_team == t) for t in teams] for m in with_xg]
    )
    margins = np.array([m.home_team_xg - m.away_team_xg for m in with_xg])
    normal_matrix = design.T @ design + np.eye(len(teams))
    ratings = np.linalg.solve(normal_matrix, design.T @ (margins - margins.mean()))
    return dict(zip(teams, zip(np.abs(design).sum(axis=0), ratings)))


def standardise_columns(points):
    """Z-score each column using the population standard deviation. Constant columns become 0."""
    points = np.array(points, dtype=float)
    has_variance = np.ptp(points, axis=0) > 0
    return (points - points.mean(axis=0)) / np.where(
        has_variance, points.std(axis=0), np.inf
    )
