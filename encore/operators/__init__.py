"""Generic keyed operators, each a composition of DataFrame operations.

* ``dedup``      -- keep the first / last whole row per key in a given order;
* ``lookup``     -- left joins on exact, null-safe keys (fan-out kept);
* ``ids``        -- dense surrogate keys without a single-task window;
* ``merge``      -- insert-ignore and type-1 upsert as joins;
* ``checks``     -- rule violations, null counts, repeated keys;
* ``sequence``   -- previous / next value and running counts per key, split
  into time buckets so no key's rows meet in one task;
* ``components`` -- connected components by label propagation.
"""
