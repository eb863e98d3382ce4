"""DataFrame-to-DataFrame transformations.

Operators that take ``samples`` expect them cleaned by :func:`floorwave.operators.cleaning.filter_valid_samples`.
The ``by`` argument, where present, is the grouping key: ``NETWORK_KEY`` to analyse each network of each site
separately, or ``SITE_KEY`` to pool a site's networks.
"""
