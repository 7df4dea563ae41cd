"""Plain pandas statements of the cleansing rules, used as brute-force references."""

import hashlib

import pandas as pd

from test_functions import python_normalize


def tenths(cust, prod, qty, price, disc):
    t = 10
    t -= 2 if cust is None or cust == "" else 0
    t -= 2 if prod is None or prod == "" else 0
    t -= 3 if qty is None or pd.isna(qty) or qty < 1 else 0
    t -= 3 if price is None or pd.isna(price) or price < 0 else 0
    if disc is None or pd.isna(disc):
        t -= 1
    elif disc < 0 or disc > 1:
        t -= 2
    return max(0, t)


def clean_orders(events: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in events.itertuples(index=False):
        disc = 0.0 if r.discount is None or pd.isna(r.discount) else r.discount
        cust = None if r.customer_id is None or r.customer_id == "" else hashlib.sha256(r.customer_id.encode()).hexdigest()
        score = tenths(cust, r.product_id, r.quantity, r.unit_price, disc) / 10.0
        keep = (
            score > 0.7
            and r.order_id is not None
            and not pd.isna(r.quantity) and r.quantity > 0
            and not pd.isna(r.unit_price) and r.unit_price >= 0
            and r.event_timestamp is not None and not pd.isna(r.event_timestamp)
        )
        if keep:
            rows.append(
                dict(order_id=r.order_id, customer_id=cust, category=python_normalize(r.category), quantity=int(r.quantity),
                     unit_price=r.unit_price, discount=disc, device_type=r.device_type, event_timestamp=r.event_timestamp,
                     processing_time=r.arrived_at, quality_score=score, payment_method=r.payment_method,
                     product_id=r.product_id)
            )
    df = pd.DataFrame(rows)
    order = ["processing_time", "customer_id", "product_id", "category", "quantity", "unit_price", "discount",
             "payment_method", "device_type"]
    df = df.sort_values(order, kind="mergesort", na_position="first")
    return df.groupby(["order_id", "event_timestamp"], sort=False).tail(1)
