"""Arrow and NumPy kernels that run inside Spark tasks, each on a bounded amount of data."""

import heapq
import sys
import unicodedata
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 16
_PATH_LABEL_TYPE = pa.struct(
    {
        "start": pa.string(),
        "period": pa.int32(),
        "party": pa.int64(),
        "node": pa.string(),
        "cost": pa.int64(),
        "via": pa.list_(pa.int64()),
    }
)


def folded_names(names: pa.Array) -> pa.Array:
    """Normalize names by trimming spaces, lowercasing and converting to Unicode NFC."""
    return pa.array(
        [
            unicodedata.normalize("NFC", name.strip(" ").lower())
            for name in names.to_pylist()
        ],
        pa.string(),
    )


def douglas_peucker(tracks: pa.ListArray, tolerance_m: float) -> pa.ListArray:
    """Run vectorized Douglas-Peucker on a batch of non-empty tracks and return masks of the vertices to keep."""
    vertices = tracks.flatten()
    points = vertices.field("x").to_numpy() + 1j * vertices.field("y").to_numpy()
    sizes = tracks.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(len(points))
    start = np.repeat(offsets[:-1], sizes)
    end = np.repeat(offsets[1:] - 1, sizes)
    keep = (index == start) | (index == end)
    index = index[~keep]
    start = start[~keep]
    end = end[~keep]
    while len(index):
        chord = points[end] - points[start]
        offset = points[index] - points[start]
        projection = np.clip(
            (offset * chord.conj()).real / np.maximum(np.abs(chord) ** 2, 1e-300), 0, 1
        )
        distance = np.nan_to_num(np.abs(offset - projection * chord), nan=np.inf)
        is_span_start = np.diff(start, prepend=-1) != 0
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_distance = np.maximum.reduceat(distance, span_starts)[span_ids]
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance, index, len(points)), span_starts
        )[span_ids]
        should_split = max_distance > tolerance_m
        keep[farthest[should_split]] = True
        start = np.where(index > farthest, farthest, start)
        end = np.where(index < farthest, farthest, end)
        pending = should_split & (index != farthest)
        index = index[pending]
        start = start[pending]
        end = end[pending]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keep))


def local_roots(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to its connected component's ``root``, per chunk of about ``max_edges`` edges ``a``-``b``."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= max_edges:
            yield _find_component_roots(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _find_component_roots(pa.Table.from_batches(buffer))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
    nodes = pc.unique(endpoints)
    # Choose roots by hash. If chosen by name, a chain of ascending names would shrink by only one edge per pass.
    nodes = nodes.take(
        np.argsort(
            pd.util.hash_array(nodes.to_numpy(zero_copy_only=False), categorize=False)
        )
    )
    a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def cross_tile(searches: pa.Table, links: pa.Table) -> pa.Table:
    """Extend shortest-path searches through one map tile, from their ``entries`` to their ``goals`` and tile exits."""
    links = links.sort_by(
        [
            (name, "ascending")
            for name in ("head", "tail", "link_id")
            if name in links.column_names
        ]
    )
    node_names = pc.unique(
        pa.chunked_array([*links["head"].chunks, *links["tail"].chunks], pa.string())
    ).sort()
    sources, targets = (
        pc.index_in(links[endpoint], node_names).to_numpy()
        for endpoint in ("head", "tail")
    )
    link_offsets = np.searchsorted(sources, np.arange(len(node_names) + 1)).tolist()
    exits = set(targets[np.flatnonzero(links["leaves_tile"].to_numpy())].tolist())
    link_ids = links["link_id"].to_pylist() if "link_id" in links.column_names else None
    sources, targets, node_names = (
        sources.tolist(),
        targets.tolist(),
        node_names.to_pylist(),
    )
    node_index = {name: index for index, name in enumerate(node_names)}

    path_labels = []
    for period, period_searches in groupby(
        searches.sort_by("period").to_pylist(), itemgetter("period")
    ):
        costs = pc.list_element(links["costs"], period).to_numpy().tolist()
        for search in period_searches:
            entries = {
                node_index[entry["node"]]: entry
                for entry in search["entries"]
                if entry["node"] in node_index
            }
            goals = {node_index.get(goal) for goal in search["goals"]}
            start_costs = {node: entry["cost"] for node, entry in entries.items()}
            settled, predecessor_links = _dijkstra(
                link_offsets, targets, costs, start_costs, goals, search["ceiling"]
            )
            for node in settled.keys() & (goals | exits):
                reversed_path, current = [], node
                while link_ids and current in predecessor_links:
                    reversed_path.append(link_ids[predecessor_links[current]])
                    current = sources[predecessor_links[current]]
                path = entries[current]["via"] + reversed_path[::-1] if link_ids else []
                path_labels.append(
                    (
                        search["start"],
                        period,
                        search["party"],
                        node_names[node],
                        settled[node],
                        path,
                    )
                )
    return pa.Table.from_struct_array(pa.array(path_labels, _PATH_LABEL_TYPE))


def _dijkstra(
    link_offsets: list[int],
    targets: list[int],
    costs: list[int],
    start_costs: dict[int, int],
    goals: set,
    cost_limit: int,
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the minimum costs of settled nodes and the predecessor links, stopping once all goals are settled."""
    best_costs = dict(start_costs)
    settled = {}
    predecessor_links = {}
    remaining_goals = len(goals)
    queue = sorted((cost, node) for node, cost in start_costs.items())
    while queue and remaining_goals:
        cost, node = heapq.heappop(queue)
        if node in settled:
            continue
        settled[node] = cost
        remaining_goals -= node in goals
        for link in range(link_offsets[node], link_offsets[node + 1]):
            target = targets[link]
            new_cost = cost + costs[link]
            if new_cost < best_costs.get(target, cost_limit):
                best_costs[target], predecessor_links[target] = new_cost, link
                heapq.heappush(queue, (new_cost, target))
    return settled, predecessor_links


def filter_pairs_at_arrival(
    batches: Iterator[pa.RecordBatch], cells_per_degree: int, min_probability_pct: int
) -> Iterator[pa.RecordBatch]:
    """Yield pairs active at the forecast arrival, with the step's ``onward_s``. Expects input sorted by route and step."""
    pending_batches = []
    for chunk in batched(filter(len, batches), _BATCHES_PER_CHUNK):
        pairs, last_step_start = _propagate_delays(
            pa.concat_batches([*pending_batches, *chunk]),
            cells_per_degree,
            min_probability_pct,
        )
        yield _filter_active_pairs(pairs[:last_step_start])
        # The last step may continue in the next batch. Keep its last row, even if inactive, to carry over the delay.
        pending_batches = [_filter_active_pairs(pairs[last_step_start:-1]), pairs[-1:]]
    yield from map(_filter_active_pairs, pending_batches)


def _filter_active_pairs(pairs: pa.RecordBatch) -> pa.RecordBatch:
    delay = pairs["carried_s"]
    return pairs.filter(
        pc.and_(
            pc.less_equal(pairs["from_s"], delay),
            pc.less_equal(delay, pairs["until_s"]),
        )
    )


def _propagate_delays(
    pairs: pa.RecordBatch, cells_per_degree: int, min_probability_pct: int
) -> tuple[pa.RecordBatch, int]:
    """Set each step's ``carried_s`` and ``onward_s``, vectorized across routes. Also return the last step's row offset."""
    columns = {
        name: pairs[name].to_numpy(zero_copy_only=False)
        for name in pairs.column_names
        if name != "incident_id"
    }
    columns["incident_id"] = (
        pairs["incident_id"].dictionary_encode("encode").indices.to_numpy()
    )
    is_route_start = _run_start_mask(columns["route_id"])
    is_step_start = _run_start_mask(columns["route_id"], columns["step_index"])
    route_ids = np.cumsum(is_route_start) - 1
    step_ids = np.cumsum(is_step_start)
    step_rank = step_ids - step_ids[is_route_start][route_ids]
    cumulative_delay = columns["carried_s"][is_route_start]
    delay_before, delay_after = np.empty((2, len(pairs)), np.int64)
    for rows in np.split(
        np.argsort(step_rank, kind="stable"), np.cumsum(np.bincount(step_rank))[:-1]
    ):
        delay_before[rows] = arrival_delay = cumulative_delay[route_ids[rows]]
        active_rows = rows[
            (columns["from_s"][rows] <= arrival_delay)
            & (arrival_delay <= columns["until_s"][rows])
        ]
        if len(active_rows):
            active_pairs = {
                name: values[active_rows] for name, values in columns.items()
            }
            np.add.at(
                cumulative_delay,
                *_estimate_likely_delays(
                    route_ids[active_rows],
                    active_pairs,
                    cells_per_degree,
                    min_probability_pct,
                )
            )
        delay_after[rows] = cumulative_delay[route_ids[rows]]
    for name, values in (("carried_s", delay_before), ("onward_s", delay_after)):
        pairs = pairs.set_column(
            pairs.schema.get_field_index(name),
            pairs.schema.field(name),
            pa.array(values),
        )
    return pairs, int(np.flatnonzero(is_step_start)[-1])


def _estimate_likely_delays(
    route_ids: np.ndarray,
    pairs: dict[str, np.ndarray],
    cells_per_degree: int,
    min_probability_pct: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the route and delay of each likely cluster. A mismatch with the main estimate only costs an extra pass."""
    dates = pairs["observed_date"]
    jam_types = pairs["jam_type"]
    incident_ids, rows = _factorize_keys(
        route_ids, dates, jam_types, pairs["incident_id"]
    )
    *position, delay = (
        _grouped_weighted_mean(incident_ids, pairs[name], pairs["copies"])
        for name in ("longitude", "latitude", "delay_s")
    )
    x, y = (
        np.sign(degrees)
        * np.floor(np.round(np.abs(degrees * cells_per_degree), 6) + 0.5)
        for degrees in position
    )
    cell_ids, cell_first_rows = _factorize_keys(route_ids[rows], jam_types[rows], x, y)
    cell_day_ids, day_first_rows = _factorize_keys(cell_ids, dates[rows])
    has_delay = np.bincount(cell_day_ids, ~np.isnan(delay)) > 0
    daily_delay = np.where(
        has_delay, np.bincount(cell_day_ids, np.nan_to_num(delay)), np.nan
    )

    cell_ids = cell_ids[day_first_rows]
    weekday_factor = pairs["weekday_factor"][rows[day_first_rows]]
    rows = rows[cell_first_rows]
    n_days = np.bincount(cell_ids)
    route_type_ids, route_type_starts = _factorize_keys(
        route_ids[rows], jam_types[rows]
    )
    frequency = np.where(
        pairs["is_roadwork"][rows],
        1,
        n_days / np.maximum.reduceat(n_days, route_type_starts)[route_type_ids],
    )
    probability_pct = _grouped_weighted_mean(cell_ids, weekday_factor) * 100 * frequency
    expected_delay = np.nan_to_num(
        np.ceil(
            np.round(
                _grouped_weighted_mean(cell_ids, daily_delay) * probability_pct / 100, 6
            )
        )
    )
    is_likely = np.floor(np.round(probability_pct, 6)) >= min_probability_pct
    return route_ids[rows][is_likely], expected_delay[is_likely].astype(np.int64)


def _run_start_mask(*keys: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [[True], np.any([key[1:] != key[:-1] for key in keys], axis=0)]
    )


def _factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group id, assigned in key order, and the index of each group's first row."""
    order = np.lexsort(keys[::-1])
    is_group_start = _run_start_mask(*(key[order] for key in keys))
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, order[is_group_start]


def _grouped_weighted_mean(
    group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Return the weighted mean of each group, ignoring NaN values."""
    total_weight = np.bincount(group_ids, ~np.isnan(values) * weights)
    return np.bincount(group_ids, np.nan_to_num(values) * weights) / np.where(
        total_weight > 0, total_weight, np.nan
    )
