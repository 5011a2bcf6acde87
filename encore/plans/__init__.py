"""The star schema and the data work around it, built from the operators.

* ``star``       -- rows of the five tables of a bulk load;
* ``merges``     -- insert-mode updates, one conflict rule per table;
* ``loads``      -- validated, all-or-nothing loads of the two feeds;
* ``validation`` -- load rules and constraint checks;
* ``audits``     -- data-quality audits of feeds and stored tables;
* ``analytics``  -- listening analytics;
* ``approx``     -- sketches with error bounds and artist alias groups;
* ``exports``    -- facts by day and as tab-separated text.
"""
