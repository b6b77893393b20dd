"""Accounting domain constants: sections, headings, colours, accounts and key columns."""

from typing import Literal

# The three invoice types: special VAT sales, ordinary sales and purchases.
SPECIAL_INVOICE = "专票"
ORDINARY_INVOICE = "普票"
PURCHASE_INVOICE = "进项"
SALES_TYPES = (SPECIAL_INVOICE, ORDINARY_INVOICE)
# ASCII names for the invoice types, safe in any file system and locale.
SECTION_NAMES = {
    SPECIAL_INVOICE: "special",
    ORDINARY_INVOICE: "ordinary",
    PURCHASE_INVOICE: "purchase",
}

# The marker text that starts each section of a monthly sheet, in top-to-bottom order.
SECTION_MARKERS = {
    SPECIAL_INVOICE: "本月开出专票",
    ORDINARY_INVOICE: "本月开出普票",
    PURCHASE_INVOICE: "本月收到进项",
}

# Keywords that identify a subtotal row, and the label of the totals row that ends a stored section.
SUMMARY_KEYWORDS = ("小计", "合计", "统计", "汇总")
TOTALS_LABEL = "合计"

# Invoice line columns mapped to their sheet headings, in standard order.
LINE_HEADINGS = {
    "party_name": "单位名称",
    "invoice_date": "日期",
    "invoice_count": "发票张数",
    "invoice_no": "发票号",
    "gross_total": "单票合计",
    "net_amount": "金额",
    "tax_amount": "税额",
    "remark": "备注",
}
AMOUNT_COLUMNS = ("gross_total", "net_amount", "tax_amount")
MEASURE_COLUMNS = ("invoice_count", *AMOUNT_COLUMNS)

# RGB fill colours that clerks use to exclude a line from booking.
MARK_COLOURS = {"yellow": "FFFF00", "green": "92D050"}

RECEIVABLE = "receivable"
PAYABLE = "payable"

CUSTOMER = "customer"
SUPPLIER = "supplier"
PartyKind = Literal["customer", "supplier"]

# Each archive's columns mapped to their headings in import and export files.
ARCHIVE_HEADINGS = {
    CUSTOMER: {
        "party_code": "客户编号",
        "full_name": "客户名称",
        "short_name": "客户简称",
        "parent_name": "总公司全称",
    },
    SUPPLIER: {
        "party_code": "供应商编号",
        "full_name": "供应商名称",
        "short_name": "供应商简称",
    },
}
NAME_FIELDS = ("full_name", "short_name", "parent_name")
REQUIRED_FIELDS = ("party_code", "full_name")

# The accounts that a sales voucher posts to, with the title used in each line's summary.
RECEIVABLE_ACCOUNT = "122"
REVENUE_ACCOUNT = "501"
OUTPUT_TAX_ACCOUNT = "2210102"
ACCOUNT_TITLES = {
    RECEIVABLE_ACCOUNT: "应收账款",
    REVENUE_ACCOUNT: "销售收入",
    OUTPUT_TAX_ACCOUNT: "销项税",
}

# The status of an upload, sheet or file that passed validation.
STATUS_OK = "ok"

# Key columns.
COMPANY_MONTH_KEY = ("company_id", "acct_month")
UPLOADED_SHEET_KEY = ("upload_id", "sheet_name")
UPLOAD_PERIOD_KEY = ("company_id", "acct_year", "req_month")
ARCHIVE_ENTRY_KEY = ("party_kind", "party_code")
