"""Star schema layer: dimensions and facts linked by surrogate keys.

Each entity module defines its rules as DataFrame transformations and provides a ``merge_*`` step
that merges valid rows into the target table. ``layer`` runs those steps and stores rejected rows.
``views`` exposes the same star schema to reports, whether stored or derived on the fly.
"""
