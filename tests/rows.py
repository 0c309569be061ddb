"""Builders of small raw sale records for tests."""

from __future__ import annotations

from salesmart.schemas import RAW_COLUMNS, RAW_SCHEMA


def base_record(**overrides) -> dict:
    """A valid raw record; names, places and mails are made up for the test."""
    rec = {c: None for c in RAW_COLUMNS}
    rec.update(
        file_num=0, id=1,
        customer_first_name="Ana", customer_last_name="Roe", customer_age="34",
        customer_email="ana@shop.example", customer_country="Peru", customer_postal_code="1000",
        customer_pet_type="cat", customer_pet_name="Tom", customer_pet_breed="tabby",
        seller_first_name="Sam", seller_last_name="Lee", seller_email="sam@shop.example",
        seller_country="Chile", seller_postal_code="2000",
        product_name="Dog Food", product_category="Food", product_price="10.00",
        product_quantity="5", sale_date="2/3/2021", sale_customer_id="1", sale_seller_id="1",
        sale_product_id="1", sale_quantity="1", sale_total_price="10.00",
        store_name="Pets One", store_location="1 Main St", store_city="Lima", store_state="LI",
        store_country="Peru", store_phone="555", store_email="one@shop.example",
        pet_category="Mammals", product_weight="1.5", product_color="red", product_size="S",
        product_brand="Acme", product_material="paper", product_description="food",
        product_rating="4.5", product_reviews="10", product_release_date="1/1/2020",
        product_expiry_date="1/1/2030", supplier_name="Sup A", supplier_contact="Kim",
        supplier_email="kim@sup.example", supplier_phone="777", supplier_address="2 Dock",
        supplier_city="Cusco", supplier_country="Peru",
    )
    rec.update(overrides)
    return rec


def raw_frame(spark, records: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in records], RAW_SCHEMA)


class Frames:
    """Named DataFrames exposed like stored tables (``t.fact_sales``)."""

    def __init__(self, **tables):
        self.__dict__.update(tables)
