"""Schema definitions for source tables and claim records."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(18, 6)


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type.

    Spark would read a missing Parquet column as nulls, which would silently drop claims.
    Extra columns are allowed.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


# One exported unit matched to one import line; the schema of the ledger and the claim file.
CLAIM = build_schema(
    pull_date=DATE,
    exporter=TEXT,
    exportdate=DATE,
    carrier=TEXT,
    trackingnumber=TEXT,
    destination=TEXT,
    productcode=TEXT,
    invoice=TEXT,
    serialnumber=TEXT,
    tracking2=TEXT,
    qty=INT,
    unitofmeasure=TEXT,
    hs_code=TEXT,
    hs_code2=TEXT,
    description=TEXT,
    exportprice=MONEY,
    unit_1=TEXT,
    entry_no=TEXT,
    substituted=INT,
    stylecode=TEXT,
    importdescription=TEXT,
    deliverydate=DATE,
)

TABLES = {
    "shipped_units": build_schema(
        invoicenum=TEXT,
        transactionid=BIGINT,
        shipmentid=BIGINT,
        sstatus=TEXT,
        shippingcountry=TEXT,
        rdate=TIMESTAMP,
        serialnumber=TEXT,
        productcode=TEXT,
        ssales=MONEY,
        ordertype=TEXT,
    ),
    "shipments": build_schema(
        shipmentid=BIGINT,
        transactionid=BIGINT,
        orderdate=DATE,
        trackingnumber=TEXT,
        deliverydate=DATE,
        cost=MONEY,
        extrastatus=TEXT,
        returndate=TIMESTAMP,
        refunddate=TIMESTAMP,
        verifiedby=TEXT,
    ),
    "order_headers": build_schema(
        transactionid=BIGINT,
        invoicenum=TEXT,
        ordertype=TEXT,
        shippingoption=TEXT,
        amount=MONEY,
        avsresult=TEXT,
        shippingstreet=TEXT,
        ccstreet=TEXT,
        shippingcountry=TEXT,
        cctype=TEXT,
        paymenttokenservice=TEXT,
        paymentgatewaytype=TEXT,
    ),
    "order_reviews": build_schema(
        transactionid=BIGINT,
        invoice=TEXT,
        orderdate=DATE,
        site=TEXT,
        payment=TEXT,
        gateway=TEXT,
        country=TEXT,
        cancelcategory=TEXT,
        amount=MONEY,
        pfraudrange=INT,
        request_verify=TEXT,
    ),
    "order_log": build_schema(
        log_id=BIGINT,
        logged_at=TIMESTAMP,
        feed=TEXT,
        objectid=BIGINT,
        invoice=TEXT,
        fieldname=TEXT,
        action_name=TEXT,
        pfraud=DOUBLE,
    ),
    "chargebacks": build_schema(
        id=BIGINT,
        invoice=TEXT,
        status=TEXT,
        amount=MONEY,
        currency=TEXT,
        casenum=TEXT,
        receivedate=TIMESTAMP,
        chargebackdate=TIMESTAMP,
        settledate=TIMESTAMP,
        reason=TEXT,
        reasoncode=TEXT,
        cbcovered=TEXT,
        site=TEXT,
        entryby=TEXT,
    ),
    "products": build_schema(code=TEXT, name=TEXT, isportfolio=INT),
    "inventory_items": build_schema(
        serialnumber=TEXT,
        cost=MONEY,
        ponum=TEXT,
        product=TEXT,
        receivedate=TIMESTAMP,
        qtyreceived=INT,
        ismexicoserial=INT,
    ),
    "po_lines": build_schema(
        id=BIGINT,
        ponum=TEXT,
        productcode=TEXT,
        stylecode=TEXT,
        stylenum=TEXT,
        color=TEXT,
        factory_pos=ArrayType(
            build_schema(fponum=TEXT, masterfponum=TEXT, stylecode=TEXT, fpostatus=TEXT)
        ),
    ),
    "import_lines": build_schema(
        entry_no=TEXT,
        po_numbers=TEXT,
        stylecode=TEXT,
        import_date=DATE,
        hs_code=TEXT,
        hs_code2=TEXT,
        adv_rate=RATE,
        adv_rate2=RATE,
        unit_1=TEXT,
        description=TEXT,
    ),
    "claim_history": StructType([StructField("book", TEXT), *CLAIM.fields]),
    "lookups": build_schema(
        kind=TEXT,
        code=TEXT,
        sitename=TEXT,
        report_siteflag=TEXT,
        countrycode=TEXT,
        us=INT,
        label=TEXT,
        pfraudrange=INT,
        r_dom_target=RATE,
        r_intl_target=RATE,
        f_dom_target=RATE,
        f_intl_target=RATE,
        updatedate=DATE,
        feedname=TEXT,
        rate=RATE,
        yr=INT,
        mo=INT,
        gateway=TEXT,
        payment=TEXT,
        region=TEXT,
        cb_count=INT,
        cb_cost=MONEY,
    ),
    "import_quantities": build_schema(
        line_id=BIGINT,
        entry_no=TEXT,
        po_numbers=TEXT,
        stylecode=TEXT,
        hs_code=TEXT,
        pieces=INT,
    ),
}

# Maps each lookup kind in the lookups table to the columns it uses in addition to code.
LOOKUP_COLUMNS = {
    "site": ("sitename", "report_siteflag"),
    "country": ("countrycode", "us"),
    "tariff": (),
    "target": (
        "pfraudrange",
        "r_dom_target",
        "r_intl_target",
        "f_dom_target",
        "f_intl_target",
    ),
    "fx": ("updatedate", "feedname", "rate"),
    "cost": (
        "yr",
        "mo",
        "gateway",
        "payment",
        "region",
        "pfraudrange",
        "cb_count",
        "cb_cost",
    ),
    "alias": ("label",),
    "reason": ("label",),
}
