"""Where data comes from and goes to.

* ``tables``     -- the feed and stored tables of a folder, with declared schemas;
* ``json_lines`` -- strict JSON-lines scans of feed folders, with positions;
* ``warehouse``  -- Parquet tables published together by manifest;
* ``tsv``        -- headerless tab-separated text;
* ``jdbc``       -- all-or-nothing appends to a relational table.
"""
