"""Names that the source systems give to the fields of their exports, by table column."""

# Fields of the six source objects and of the sales-history report, under the names in their exports.
SOURCE_FIELDS = {
    "products": {
        "product_id": "Id", "attributes": "attributes", "product_code": "ProductCode", "product_family": "Product_Family__c",
        "description": "Description", "vintage": "Current_Vintage__c", "country": "Country__c", "size": "Size__c", "units_per_case": "Bt_Cs__c",
        "cost_nj": "Item_Cost_SBC__c", "cost_ca": "Item_Cost_CA__c", "cost_il": "Item_Cost_ILL__c", "cost_va": "Item_Cost_VA__c",
        "on_hand_total": "Cases_On_Hand__c", "committed_total": "Total_Committed_Cases__c", "inv_value_total": "Total_Inv_Value__c",
        "on_hand_nj": "SBC_Cases_OH__c", "committed_nj": "NY_NJ_Committed_Cases__c", "available_nj": "NY_NJ_Available_Cases__c", "inv_value_nj": "SBC_Inv_Value__c",
        "on_hand_ca": "CA_Cases_OH__c", "committed_ca": "CA_Committed_Cases__c", "available_ca": "CA_Available_Cases__c", "inv_value_ca": "CA_Inv_Value__c",
        "on_hand_il": "ILL_Cases_OH__c", "committed_il": "ILL_Committed_Cases__c", "available_il": "ILL_Available_Cases__c", "inv_value_il": "ILL_Inv_Value__c",
        "on_hand_va": "VA_Cases_OH__c", "committed_va": "VA_Committed_Cases__c", "available_va": "VA_Available_Cases__c", "inv_value_va": "VA_Inv_Value__c",
        "on_order_nj": "SBC_Cases_on_Order__c", "on_order_ca": "CAW1_Cases_on_Order__c", "next_drop_cases": "Cases__c", "next_drop_date": "Next_Drop_Date__c",
        "is_active": "IsActive", "modified_at": "LastModifiedDate",
    },
    "invoice_lines": {
        "line_id": "Id", "product_id": "Item_No__c", "item_name": "Item_Name__c", "warehouse": "Warehouse__c", "cases_sold": "Cases_Sold__c",
        "delivery_date": "Delivery_Date_from_Invoice__c", "modified_at": "LastModifiedDate", "is_deleted": "IsDeleted",
    },
    "ap_invoices": {
        "ap_id": "Id", "account": "Account__c", "currency": "Doc_Currency__c", "doc_type": "DocType__c", "status": "Order_Status__c", "total": "Total__c",
        "amount_paid": "Amount_Paid__c", "doc_rate": "Doc_Rate__c", "due_date": "Due_Date__c", "aging_days": "Aging_Days__c",
    },
    "ar_invoices": {
        "ar_id": "Id", "account": "Account__c", "dba": "DBA__c", "status": "Invoice_Status__c", "external_id": "External_ID__c", "balance": "Balance__c",
        "due_date": "Due_Date__c", "aging_days": "Aging__c", "doc_type": "Document_Type__c",
    },
    "po_lines": {
        "po_line_id": "Id", "account": "Account__c", "po_number": "PO_Number__c", "status": "PO_Status__c", "total": "Total_Price__c", "amount_paid": "Amount_Paid__c",
        "doc_rate": "Current_Rate__c", "currency": "Currency__c", "due_date": "Payment_Date__c", "product_family": "Family__c", "terms": "Terms__c",
        "warehouse": "Whs_Code__c", "is_active_product": "Active_Product__c",
    },
    "sales_history": {
        "line_id": "Line Number", "product_family": "Item Description: Product Family", "size": "Item Description: Size", "warehouse": "Warehouse", "is_sample": "Sample",
        "delivery_date": "Delivery Date", "cases_sold": "Cases Sold", "customer_name": "Customer Name", "invoice_number": "Invoice Number", "item_description": "Item Description",
    },
}
