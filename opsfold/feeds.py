"""Feed specifications: one declarative record per report type.

A feed says which raw tables belong to it (a lower-case ``LIKE`` pattern on the
table name), which business columns it keeps and in what order, which text
timestamps are parsed and shifted to a common clock, how versions of a record
are collapsed, and how the unified target is laid out.  One pipeline
(:func:`opsfold.plans.unify.unify`) serves every spec, including ones a user adds.

Column lists are written as ``name:type`` with ``d`` = decimal(18,4),
``l`` = bigint, ``b`` = boolean, ``t`` = timestamp held as
``yyyy-MM-dd HH:mm:ss`` text, and no suffix = string.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Mapping

from pyspark.sql import types as T

TYPE_CODES = {
    "": T.StringType(),
    "t": T.StringType(),
    "d": T.DecimalType(18, 4),
    "l": T.LongType(),
    "b": T.BooleanType(),
}

LOADER_COLUMNS = ("_loader_user_id", "_loader_batch_runtime", "_loader_batch_id")
LOADER_TYPES = (T.StringType(), T.LongType(), T.LongType())
RUNTIME = "_loader_batch_runtime"
SOURCE = "_source_table"

# Dedup rules.
LATEST_BATCH = "latest_batch"  # every row of the newest batch per key (ties kept)
LATEST_UPDATE = "latest_update"  # every row greatest by (parsed Updated, runtime)
ONE_ROW = "one_row"  # exactly one row: newest batch, then least by the other columns


def parse_columns(spec: str) -> tuple[tuple[str, str], ...]:
    """``"A B:l C:t"`` -> ``(("A", ""), ("B", "l"), ("C", "t"))``: a report's columns in order, with type codes."""
    out = []
    for item in spec.split():
        name, _, code = item.partition(":")
        out.append((name, code))
    return tuple(out)


@dataclass(frozen=True)
class FeedSpec:
    name: str
    pattern: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    dedup: str
    cluster_by: str
    partition_by: str | None
    raw_table: str
    not_pattern: str | None = None
    shifted: tuple[str, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict)
    constants_after: Mapping[str, str] = field(default_factory=dict)  # constant -> column it follows
    version_column: str | None = None  # business time used by LATEST_UPDATE
    version_then_runtime: bool = True  # LATEST_UPDATE breaks business-time ties by batch runtime
    sequence_order: tuple[str, ...] = ()  # numbering of kept rows (invoices)
    sequence_before_dedup: bool = False
    dedup_extra_raw_keys: tuple[str, ...] = ()  # raw text columns added to the dedup key
    exchange_rates: bool = False
    rate_time_column: str | None = None
    currency_column: str | None = None
    loader_prefix: str = "_"

    @property
    def raw_names(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.columns)

    @property
    def timestamp_columns(self) -> tuple[str, ...]:
        return tuple(n for n, c in self.columns if c == "t")

    def out_name(self, raw: str) -> str:
        return self.renames.get(raw, raw)

    @property
    def merge_keys(self) -> tuple[str, ...]:
        return (SOURCE,) + tuple(self.out_name(k) for k in self.keys)

    @property
    def partition_column(self) -> str | None:
        return self.out_name(self.partition_by) if self.partition_by else None

    def with_(self, **changes) -> "FeedSpec":
        return replace(self, **changes)

    def raw_schema(self) -> T.StructType:
        """Schema of a conforming raw table: name column, business columns, loader columns."""
        fields = [T.StructField("source_table", T.StringType())]
        fields += [T.StructField(n, TYPE_CODES[c]) for n, c in self.columns]
        prefix = self.loader_prefix
        fields += [
            T.StructField(prefix + n.lstrip("_"), t) for n, t in zip(LOADER_COLUMNS, LOADER_TYPES)
        ]
        return T.StructType(fields)


# Business columns of each report, in report order (names are the reports' own spellings).
SALE_ORDER_COLUMNS = parse_columns("""
NotificationEmail NotificationMobile SaleOrderItemCode DisplayOrderCode ReversePickupCode
ReversePickupCreatedDate ReversePickupReason RequireCustomization:b COD:b ShippingAddressId Category
InvoiceCode InvoiceCreated ShippingAddressState ShippingAddressCountry ShippingAddressPincode
BillingAddressState BillingAddressPincode ShippingMethod ItemSKUCode ChannelProductId ItemTypeName
ItemTypeColor ItemTypeSize ItemTypeBrand ChannelName SKURequireCustomization:b GiftWrap:b GiftMessage
HSNCode MRP:d totalprice:d SellingPrice:d CostPrice:d PrepaidAmount:d Subtotal:d Discount:d
GSTTaxTypeCode CGST:d IGST:d SGST:d UTGST:d CESS:d CGSTRate:d IGSTRate:d SGSTRate:d
UTGSTRate:d CESSRate:d Tax_:d TaxValue:d VoucherCode ShippingCharges:d ShippingMethodCharges:d
CODServiceCharges:d GiftWrapCharges:d PacketNumber:l OrderDateasdd_mm_yyyyhh_MM_ss:t SaleOrderCode
OnHold:b SaleOrderStatus Priority:l Currency CurrencyConversionRate:d SaleOrderItemStatus
CancellationReason Shippingprovider ShippingArrangedBy ShippingPackageCode ShippingPackageCreationDate
ShippingPackageStatusCode ShippingPackageType Length_mm_:d Width_mm_:d Height_mm_:d DeliveryTime
TrackingNumber DispatchDate Facility ReturnDate ReturnReason Created:t Updated:t CombinationIdentifier
CombinationDescription TransferPrice:d ItemCode IMEI Weight:d GSTIN CustomerGSTIN TIN FulfillmentTAT
ChannelShipping ItemDetails EWayBillNo EWayBillDate EWayBillValidTill TCSAmount:d ShippingCourier
PaymentInstrument ShippingAddressName ShippingAddressLine1 ShippingAddressLine2 ShippingAddressCity
ShippingAddressPhone BillingAddressId BillingAddressName BillingAddressLine1 BillingAddressLine2
BillingAddressCity BillingAddressCountry BillingAddressPhone
""")

INVOICE_COLUMNS = parse_columns("""
OrderNo InvoiceNo ShippingPackageCode ShippingPackageStatusCode InvoiceCreatedDate:t ChannelInvoiceCreatedDate
CustomerName SKUCode SKUName Quantity:l InvoiceTax:d InvoiceTotal:d InvoiceCancelled:b HSNCode
GSTTaxTypeCode CGST:d IGST:d SGST:d UTGST:d CGSTRate:d IGSTRate:d SGSTRate:d UTGSTRate:d
CESSRate:d ShippingCharge:d CODCharge:d TCSAmount:d ChannelName UniwareInvoiceCode Facility
EWayBillDate EWayBillNo EWayBillValidTill TaxTypeCode VAT:d CST:d AdditionalTax:d
AdditionalTaxPercentage:d TaxPercentage:d CESS:d
""")

SHIPPING_PACKAGE_COLUMNS = parse_columns("""
Facility ShippingPackageNo Status InvoiceCode EWayBillNo EWayBillDate EWayBillValidTill ShippingProvider
ShippingCourier ShippingMethod CashOnDelivery:b ShippingAddressName ShippingAddressLine1
ShippingAddressLine2 ShippingAddressCity ShippingAddressState ShippingAddressPincode ShippingAddressPhone
PicklistNumber SaleOrderCode Zone TrackingNumber ActualWeight:d ShippingCharges:d CODCharges:d
AdditionalInfo TotalPrice:d NoOfItems:l NoOfBoxes:l PackingCost:d PackageCode Length:d Width:d
Height:d Created:t DispatchTime ShippingManifestCode ReturnTime ShipmentTracking ProviderShipmentStatus
DeliveryTime Updated Channel CollectableAmount:d
""")

RETURN_INVOICE_COLUMNS = parse_columns("""
DisplayOrderCode InvoiceCode ReturnInvoiceCode ShippingPackageCode ShippingPackageStatusCode ReturnDate:t
CustomerName ItemSKUCode ItemTypeName Quantity:l UnitPrice:d CGST:d IGST:d SGST:d UTGST:d
CESS:d CGSTRate:d IGSTRate:d SGSTRate:d UTGSTRate:d CESSRate:d Facility
""")

COURIER_RETURN_COLUMNS = parse_columns("""
Facility SaleOrderNo ShippingProvider AWBNo SaleOrderItem SKUCode ReturnDate:t ReturnManifestCode
ReturnReason ReturnStatus InventoryType PutawayComment PutawayNo
""")

REVERSE_PICKUP_COLUMNS = parse_columns("""
SaleOrderItemCode SaleOrderReceived OriginalSaleOrderCode ItemName ItemSkuCode ReversePickupNo TrackingNo
DispatchedDate ReferenceCode BulkReturnId ReversePickupCreated:t ReversePickupLastUpdated ReversePickupStatus
ReversePickupAction ReturnReason ReplacementSaleOrderCode ChannelName TotalReceivedItems:l QCComment
ReversePickupCreatedBy PutawayCode PutawayCreatedBy PutawayStatus PutawayLastUpdated CourierProviderName
Facility
""")

INVENTORY_COLUMNS = parse_columns("""
Facility ItemTypeName ItemSkuCode Ean UPC ISBN Color Size CategoryName MRP:d OpenSale:l
Inventory:l InventoryBlocked:l BadInventory:l PutawayPending:l PendingInventoryAssessment:l
StockInTransfer:l OpenPurchase:l Enabled:b Updated:t CostPrice:d
""")

SHELF_INVENTORY_COLUMNS = parse_columns("""
Facility ItemTypeSKUCode ItemTypeName InventoryType Shelf Quantity:l QuantityBlocked:l
QuantityNotFound:l QuantityDamaged:l Priority:l Section BatchCode Expiry
""")

ITEM_MASTER_COLUMNS = parse_columns("""
CategoryCode ProductCode Name Description ScanIdentifier RequiresCustomization:b Length_mm_:d
Width_mm_:d Height_mm_:d Weight_gms_:d EAN UPC ISBN Color Size Brand ItemDetailFields Tags
ImageUrl ProductPageUrl TaxTypeCode GSTTaxTypeCode BasePrice:d CostPrice:d TAT:l MRP:d Updated:t
CategoryName Enabled:b Type ComponentProductCode ComponentQuantity:l ComponentPrice:d HSNCODE
TaxCalculationType BatchGroup GRNexpirytolerance_inDays_:l Dispatchexpirytolerance_inDays_:l
Returnexpirytolerance_inDays_:l Expirable:b DetermineExpiryFrom ShelfLife:l ExpiryDate Facility
""")

PURCHASE_ORDER_COLUMNS = parse_columns("""
POCode Created POCreatedBy POApprovedDate DeliveryDate ItemTypeName ItemSkuCode Category HSNCode
GSTTaxTypeCode VendorName VendorCode VendorSkuCode OrderQuantity:l RecievedQuantity:l
RejectedQuantity:l PendingQuantity:l Facility SubTotal:d CGST:d IGST:d SGST:d UTGST:d
CESS:d CGSTRate:d IGSTRate:d SGSTRate:d UTGSTRate:d CESSRate:d Total:d PurchaseOrderStatus
RejectionReason Updated:t Type POAgeing_Days_:l UnitPrice:d
""")

GOODS_RECEIPT_COLUMNS = parse_columns("""
GRNCode GRNDate:t GRNCreatedBy ItemSkuCode ItemTypeName ItemTypeColor ItemTypeSize ItemTypeBrand Facility
Category BatchCode AdditionalCost:d VendorSkuCode VendorName VendorCode GRNInvoiceNo GRNInvoiceDate
POCode PODate QuantityReceived:l QuantityRejected:l PercentageRejection:d
ValuesofGoodsReceivedwithouttaxes:d ValuesofGoodsReceivedwithtaxes:d ValuesofGoodsRejectedwithouttaxes:d
ValuesofGoodsRejectedwithtaxes:d RejectionReason GrnitemStatus Updated ExpiryDate
""")

PUTAWAY_COLUMNS = parse_columns("""
PutawayItemId ShelfCode PutawayCode Created:t CreatedBy Type ItemTypeskuCode Name Category
PutawayQuantity:l StatusCode Updated InventoryType BatchCode Facility
""")

GATEPASS_COLUMNS = parse_columns("""
GatepassCode GatepassCreatedBy Type GatepassStatus GatepassCreatedAt:t GatepassUpdatedAt Purpose Reference
ToParty ItemName ItemSkuCode Color Size Brand HSNCode UnitPrice:d Quantity:l ReceivedQuantity:l
InventoryType GatepassItemStatus Shelf Reason GatepassItemCreated GatepassItemUpdated GatepassOrderCode
Facility
""")

VENDOR_COLUMNS = parse_columns("""
VendorCode VendorName PAN TIN Created CSTNumber ServiceTaxNumber GSTNumber Website PrimaryContactName
PrimaryContactEmail PrimaryContactPhone ShippingAddressLine1 ShippingAddressLine2 ShippingAddressCity
ShippingAddressState ShippingAddressPincode ShippingAddressPhone BillingAddressLine1 BillingAddressLine2
BillingAddressCity BillingAddressState BillingAddressPincode BillingAddressPhone PurchaseExpiryPeriod:l
AgreementName AgreementStartTime AgreementEndTime AgreementText AcceptsCForm:b TaxExempted:b
RegisteredDealer:b Username Enabled:b Updated:t Facility
""")

VENDOR_ITEM_COLUMNS = parse_columns("""
Facility ProductCode ProductName UnitPrice:d Inventory:l VendorCode VendorSkuCode
LeadTime_inHours_:l Priority:l Enabled:b Updated:t
""")


FEEDS: dict[str, FeedSpec] = {
    "sale_orders": FeedSpec(
        name="sale_orders", pattern="%saleorder%", columns=SALE_ORDER_COLUMNS,
        keys=("SaleOrderItemCode", "DisplayOrderCode"), dedup=ONE_ROW,
        shifted=("OrderDateasdd_mm_yyyyhh_MM_ss", "Created", "Updated"),
        renames={"OrderDateasdd_mm_yyyyhh_MM_ss": "order_date"},
        cluster_by="ItemSKUCode", partition_by="OrderDateasdd_mm_yyyyhh_MM_ss",
        raw_table="raw_sale_orders", exchange_rates=True,
        rate_time_column="OrderDateasdd_mm_yyyyhh_MM_ss", currency_column="Currency",
    ),
    "invoices": FeedSpec(
        name="invoices", pattern="%invoice", columns=INVOICE_COLUMNS,
        keys=("OrderNo", "SKUCode"), dedup=LATEST_BATCH, shifted=("InvoiceCreatedDate",),
        sequence_order=("InvoiceTax", "InvoiceTotal"),
        cluster_by="OrderNo", partition_by="InvoiceCreatedDate", raw_table="raw_invoices",
    ),
    "shipping_packages": FeedSpec(
        name="shipping_packages", pattern="%shippingpackage", columns=SHIPPING_PACKAGE_COLUMNS,
        keys=("ShippingPackageNo",), dedup=LATEST_BATCH, shifted=("Created",),
        cluster_by="ShippingPackageNo", partition_by="Created", raw_table="raw_shipping_packages",
    ),
    "return_invoices": FeedSpec(
        name="return_invoices", pattern="%returninvoices", columns=RETURN_INVOICE_COLUMNS,
        keys=("InvoiceCode", "ItemSKUCode"), dedup=LATEST_BATCH, shifted=("ReturnDate",),
        cluster_by="InvoiceCode", partition_by="ReturnDate", raw_table="raw_return_invoices",
    ),
    "courier_returns": FeedSpec(
        name="courier_returns", pattern="%courierreturnitemwise", columns=COURIER_RETURN_COLUMNS,
        keys=("SaleOrderNo", "SaleOrderItem"), dedup=LATEST_BATCH, shifted=("ReturnDate",),
        cluster_by="SaleOrderNo", partition_by="ReturnDate", raw_table="raw_courier_returns",
    ),
    "reverse_pickups": FeedSpec(
        name="reverse_pickups", pattern="%reversepickup", columns=REVERSE_PICKUP_COLUMNS,
        keys=("ItemSkuCode", "ReversePickupNo"), dedup=LATEST_BATCH, shifted=("ReversePickupCreated",),
        cluster_by="ItemSkuCode", partition_by="ReversePickupCreated", raw_table="raw_reverse_pickups",
    ),
    "inventory": FeedSpec(
        name="inventory", pattern="%inventorysnapshot", columns=INVENTORY_COLUMNS,
        keys=("Facility", "ItemSkuCode"), dedup=LATEST_UPDATE, version_column="Updated",
        shifted=("Updated",), constants_after={"platform": "ItemSkuCode"},
        cluster_by="ItemSkuCode", partition_by="Updated", raw_table="raw_inventory_snapshots",
    ),
    "shelf_inventory": FeedSpec(
        name="shelf_inventory", pattern="%shelfwiseinventory", columns=SHELF_INVENTORY_COLUMNS,
        keys=("ItemTypeSKUCode", "Shelf"), dedup=ONE_ROW,
        cluster_by="Shelf", partition_by=None, raw_table="raw_shelf_inventory",
    ),
    "item_master": FeedSpec(
        name="item_master", pattern="%itemmaster", not_pattern="%vendoritemmaster",
        columns=ITEM_MASTER_COLUMNS, keys=("ProductCode", "ComponentProductCode"),
        dedup=LATEST_UPDATE, version_column="Updated", shifted=("Updated",),
        renames={"Brand": "brandname"},
        cluster_by="ProductCode", partition_by="Updated", raw_table="raw_item_master",
    ),
    "purchase_orders": FeedSpec(
        name="purchase_orders", pattern="%purchaseorders%", columns=PURCHASE_ORDER_COLUMNS,
        keys=("ItemSkuCode",), dedup=LATEST_UPDATE, version_column="Updated", shifted=("Updated",),
        cluster_by="ItemSkuCode", partition_by="Updated", raw_table="raw_purchase_orders",
    ),
    "goods_receipts": FeedSpec(
        name="goods_receipts", pattern="%grn", columns=GOODS_RECEIPT_COLUMNS,
        keys=("GRNCode", "ItemSkuCode"), dedup=LATEST_BATCH, shifted=("GRNDate",),
        cluster_by="GRNCode", partition_by="GRNDate", raw_table="raw_goods_receipts", loader_prefix="",
    ),
    "putaways": FeedSpec(
        name="putaways", pattern="%putaway", columns=PUTAWAY_COLUMNS,
        keys=("PutawayItemId", "ItemTypeskuCode"), dedup=LATEST_BATCH, shifted=("Created",),
        cluster_by="PutawayItemId", partition_by="Created", raw_table="raw_putaways",
    ),
    "gatepasses": FeedSpec(
        name="gatepasses", pattern="%gatepass", columns=GATEPASS_COLUMNS,
        keys=("GatepassCode", "ItemSkuCode"), dedup=LATEST_BATCH, shifted=("GatepassCreatedAt",),
        renames={"Brand": "BrandName"},
        cluster_by="GatepassCode", partition_by="GatepassCreatedAt", raw_table="raw_gatepasses",
    ),
    "vendors": FeedSpec(
        name="vendors", pattern="%vendors", columns=VENDOR_COLUMNS,
        keys=("VendorCode",), dedup=LATEST_BATCH, shifted=("Updated",),
        cluster_by="VendorCode", partition_by="Updated", raw_table="raw_vendors",
    ),
    "vendor_items": FeedSpec(
        name="vendor_items", pattern="%vendoritemmaster", columns=VENDOR_ITEM_COLUMNS,
        keys=("VendorSkuCode", "VendorCode", "ProductCode"), dedup=LATEST_BATCH, shifted=("Updated",),
        cluster_by="VendorCode", partition_by="Updated", raw_table="raw_vendor_items",
    ),
}

# The ten report tables that loaders deliver, by feed.
RAW_TABLES: dict[str, str] = {
    name: spec.raw_table
    for name, spec in FEEDS.items()
    if name not in ("courier_returns", "putaways", "gatepasses", "vendors", "vendor_items")
}


def literal_spec(feed: str) -> FeedSpec:
    """The feed at an alternative grain that some existing warehouse loads use.

    invoices: lines are numbered across every batch before old batches are dropped.
    inventory: one group per SKU whatever the facility, newest by business Updated only.
    reverse_pickups: the raw creation text joins the dedup key.
    """
    spec = FEEDS[feed]
    if feed == "invoices":
        return spec.with_(sequence_before_dedup=True)
    if feed == "inventory":
        return spec.with_(keys=("ItemSkuCode",), version_then_runtime=False)
    if feed == "reverse_pickups":
        return spec.with_(dedup_extra_raw_keys=("ReversePickupCreated",))
    raise KeyError(f"feed {feed!r} has no literal variant")
