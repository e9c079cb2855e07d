"""DataFrame-to-DataFrame transformations.

The operators share a few schemas, named consistently throughout:

* ``lines``: ``doc`` and ``text``, any number of rows per document.
* ``counts``: ``doc``, ``word`` and ``cnt``, one row per (doc, word), no zero counts.
* ``report``: ``section``, ``doc`` and ``line``; section 1 is the footer and has no ``doc``.
"""
