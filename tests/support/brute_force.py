"""Single-machine reference implementations without the operators' optimizations."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import pairwise

import numpy as np

Ride = tuple[str, str, int, int]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def page_rank(
    nodes: list, edges: Iterable[tuple], damping: float = 0.85
) -> list[tuple]:
    """Compute PageRank by solving its linear system directly."""
    num_nodes = len(nodes)
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(num_nodes, 1 - damping) / num_nodes
    scores = np.linalg.solve(np.eye(num_nodes) - damping * transition_matrix, teleport)
    return list(zip(nodes, scores.tolist(), strict=True))


def arrivals_by_rides(
    rides: list[Ride], origin: str, start_time: int
) -> list[dict[str, int]]:
    """Return the earliest arrival at each place using at most k rides, indexed by k."""
    rounds = [{origin: start_time}]
    while True:
        previous, current = rounds[-1], dict(rounds[-1])
        for from_place, to_place, dep, arr in rides:
            if from_place in previous and dep >= previous[from_place] + (
                0 if from_place == origin else 120
            ):
                current[to_place] = min(arr, current.get(to_place, arr))
        if current == previous:
            return rounds
        rounds.append(current)


def earliest_arrivals(
    rides: list[Ride], origin: str, start_time: int
) -> list[tuple[str, int, int]]:
    """Return each reachable place, its earliest arrival and the fewest rides that achieve it."""
    rounds = arrivals_by_rides(rides, origin, start_time)
    return [
        (place, arrival, [arrivals.get(place) for arrivals in rounds].index(arrival))
        for place, arrival in rounds[-1].items()
    ]


def pareto_optimal_itineraries(
    rides: list[Ride], origin: str
) -> list[tuple[str, int, int, int]]:
    """Return the non-dominated ``(place, departure, arrival, num_rides)`` itineraries.

    Later departures, earlier arrivals and fewer rides are preferred.
    """
    pareto_fronts = defaultdict(list)
    for departure in sorted(
        {dep for from_place, _, dep, _ in rides if from_place == origin}, reverse=True
    ):
        for num_rides, arrivals in enumerate(
            arrivals_by_rides(rides, origin, departure)
        ):
            for place, arrival in arrivals.items():
                if all(
                    arrival < other_arrival or num_rides < other_num_rides
                    for _, other_arrival, other_num_rides in pareto_fronts[place]
                ):
                    pareto_fronts[place].append((departure, arrival, num_rides))
    return [
        (place, *itinerary)
        for place in pareto_fronts
        if place != origin
        for itinerary in pareto_fronts[place]
    ]


def earliest_arrival_on_path(
    rides: list[Ride], places: list[str], start_time: int
) -> float:
    """Return the earliest arrival along ``places`` with one ride per leg, or infinity if infeasible."""
    earliest_departure = start_time
    for leg in pairwise(places):
        feasible_arrivals = (
            ride[3]
            for ride in rides
            if ride[:2] == leg and ride[2] >= earliest_departure
        )
        earliest_departure = min(feasible_arrivals, default=math.inf) + 120
    return earliest_departure - 120


def maximum_matching_size(edges: Iterable[tuple]) -> int:
    """Return the size of a maximum bipartite matching, using augmenting paths."""
    adjacency, matching = defaultdict(list), {}
    for left, right in edges:
        adjacency[left].append(right)

    def try_augment(left: Hashable, visited: set) -> bool:
        for right in adjacency[left]:
            if right not in visited:
                visited.add(right)
                if right not in matching or try_augment(matching[right], visited):
                    matching[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in adjacency)
