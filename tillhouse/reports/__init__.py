"""Time series, product and customer sales reports.

``orders`` arguments have one row per sale. They come from the branch tables through
``tillhouse.plans.sales.sale_orders``, or from a warehouse through
``tillhouse.plans.star.aggregate_facts_to_orders``. ``facts`` and ``lines`` have one row per order
line.
"""
