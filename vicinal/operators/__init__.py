"""DataFrame-to-DataFrame transformations.

The operators share three schemas. *Points* have a unique ``id`` and a ``vec``. *Queries* have a
unique ``query_id`` and a ``vec``. *Neighbours* have ``query_id``, ``rank`` (1-based), ``id``
and ``dist_sq``, ranked by ``(dist_sq, id)``.
"""
