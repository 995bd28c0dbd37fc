-- Every record's sold-layout values as written cell text ('' for null).
SELECT * FROM (
  SELECT record_id,
       coalesce(CAST("BuyerAgentAOR" AS VARCHAR), '') AS "BuyerAgentAOR",
       coalesce(CAST("ListAgentAOR" AS VARCHAR), '') AS "ListAgentAOR",
       coalesce(CAST("Flooring" AS VARCHAR), '') AS "Flooring",
       coalesce(CASE WHEN "ViewYN" THEN 'True' WHEN NOT "ViewYN" THEN 'False' END, '') AS "ViewYN",
       coalesce(CASE WHEN "WaterfrontYN" THEN 'True' WHEN NOT "WaterfrontYN" THEN 'False' END, '') AS "WaterfrontYN",
       coalesce(CASE WHEN "BasementYN" THEN 'True' WHEN NOT "BasementYN" THEN 'False' END, '') AS "BasementYN",
       coalesce(CASE WHEN "PoolPrivateYN" THEN 'True' WHEN NOT "PoolPrivateYN" THEN 'False' END, '') AS "PoolPrivateYN",
       coalesce(CAST("OriginalListPrice" AS VARCHAR), '') AS "OriginalListPrice",
       coalesce(CAST("ListingKey" AS VARCHAR), '') AS "ListingKey",
       coalesce(strftime("CloseDate", '%Y-%m-%d'), '') AS "CloseDate",
       coalesce(CAST("ClosePrice" AS VARCHAR), '') AS "ClosePrice",
       coalesce(CAST("ListAgentFirstName" AS VARCHAR), '') AS "ListAgentFirstName",
       coalesce(CAST("ListAgentLastName" AS VARCHAR), '') AS "ListAgentLastName",
       coalesce(CAST("Latitude" AS VARCHAR), '') AS "Latitude",
       coalesce(CAST("Longitude" AS VARCHAR), '') AS "Longitude",
       coalesce(CAST("UnparsedAddress" AS VARCHAR), '') AS "UnparsedAddress",
       coalesce(CAST("PropertyType" AS VARCHAR), '') AS "PropertyType",
       coalesce(CAST("LivingArea" AS VARCHAR), '') AS "LivingArea",
       coalesce(CAST("ListPrice" AS VARCHAR), '') AS "ListPrice",
       coalesce(CAST("DaysOnMarket" AS VARCHAR), '') AS "DaysOnMarket",
       coalesce(CAST("ListOfficeName" AS VARCHAR), '') AS "ListOfficeName",
       coalesce(CAST("BuyerOfficeName" AS VARCHAR), '') AS "BuyerOfficeName",
       coalesce(CAST("CoListOfficeName" AS VARCHAR), '') AS "CoListOfficeName",
       coalesce(CAST("ListAgentFullName" AS VARCHAR), '') AS "ListAgentFullName",
       coalesce(CAST("CoListAgentFirstName" AS VARCHAR), '') AS "CoListAgentFirstName",
       coalesce(CAST("CoListAgentLastName" AS VARCHAR), '') AS "CoListAgentLastName",
       coalesce(CAST("BuyerAgentMlsId" AS VARCHAR), '') AS "BuyerAgentMlsId",
       coalesce(CAST("BuyerAgentFirstName" AS VARCHAR), '') AS "BuyerAgentFirstName",
       coalesce(CAST("BuyerAgentLastName" AS VARCHAR), '') AS "BuyerAgentLastName",
       coalesce(CAST("FireplacesTotal" AS VARCHAR), '') AS "FireplacesTotal",
       coalesce(CAST("AssociationFeeFrequency" AS VARCHAR), '') AS "AssociationFeeFrequency",
       coalesce(CAST("AboveGradeFinishedArea" AS VARCHAR), '') AS "AboveGradeFinishedArea",
       coalesce(CAST("ListingKeyNumeric" AS VARCHAR), '') AS "ListingKeyNumeric",
       coalesce(CAST("MLSAreaMajor" AS VARCHAR), '') AS "MLSAreaMajor",
       coalesce(CAST("TaxAnnualAmount" AS VARCHAR), '') AS "TaxAnnualAmount",
       coalesce(CAST("CountyOrParish" AS VARCHAR), '') AS "CountyOrParish",
       coalesce(CAST("MlsStatus" AS VARCHAR), '') AS "MlsStatus",
       coalesce(CAST("ElementarySchool" AS VARCHAR), '') AS "ElementarySchool",
       coalesce(CASE WHEN "AttachedGarageYN" THEN 'True' WHEN NOT "AttachedGarageYN" THEN 'False' END, '') AS "AttachedGarageYN",
       coalesce(CAST("ParkingTotal" AS VARCHAR), '') AS "ParkingTotal",
       coalesce(CAST("BuilderName" AS VARCHAR), '') AS "BuilderName",
       coalesce(CAST("PropertySubType" AS VARCHAR), '') AS "PropertySubType",
       coalesce(CAST("LotSizeAcres" AS VARCHAR), '') AS "LotSizeAcres",
       coalesce(CAST("SubdivisionName" AS VARCHAR), '') AS "SubdivisionName",
       coalesce(CAST("BuyerOfficeAOR" AS VARCHAR), '') AS "BuyerOfficeAOR",
       coalesce(CAST("YearBuilt" AS VARCHAR), '') AS "YearBuilt",
       coalesce(CAST("StreetNumberNumeric" AS VARCHAR), '') AS "StreetNumberNumeric",
       coalesce(CAST("ListingId" AS VARCHAR), '') AS "ListingId",
       coalesce(CAST("BathroomsTotalInteger" AS VARCHAR), '') AS "BathroomsTotalInteger",
       coalesce(CAST("City" AS VARCHAR), '') AS "City",
       coalesce(CAST("TaxYear" AS VARCHAR), '') AS "TaxYear",
       coalesce(CAST("BuildingAreaTotal" AS VARCHAR), '') AS "BuildingAreaTotal",
       coalesce(CAST("BedroomsTotal" AS VARCHAR), '') AS "BedroomsTotal",
       coalesce(strftime("ContractStatusChangeDate", '%Y-%m-%d'), '') AS "ContractStatusChangeDate",
       coalesce(CAST("ElementarySchoolDistrict" AS VARCHAR), '') AS "ElementarySchoolDistrict",
       coalesce(CAST("CoBuyerAgentFirstName" AS VARCHAR), '') AS "CoBuyerAgentFirstName",
       coalesce(strftime("PurchaseContractDate", '%Y-%m-%d'), '') AS "PurchaseContractDate",
       coalesce(strftime("ListingContractDate", '%Y-%m-%d'), '') AS "ListingContractDate",
       coalesce(CAST("BelowGradeFinishedArea" AS VARCHAR), '') AS "BelowGradeFinishedArea",
       coalesce(CAST("BusinessType" AS VARCHAR), '') AS "BusinessType",
       coalesce(CAST("StateOrProvince" AS VARCHAR), '') AS "StateOrProvince",
       coalesce(CAST("CoveredSpaces" AS VARCHAR), '') AS "CoveredSpaces",
       coalesce(CAST("MiddleOrJuniorSchool" AS VARCHAR), '') AS "MiddleOrJuniorSchool",
       coalesce(CASE WHEN "FireplaceYN" THEN 'True' WHEN NOT "FireplaceYN" THEN 'False' END, '') AS "FireplaceYN",
       coalesce(CAST("Stories" AS VARCHAR), '') AS "Stories",
       coalesce(CAST("HighSchool" AS VARCHAR), '') AS "HighSchool",
       coalesce(CAST("Levels" AS VARCHAR), '') AS "Levels",
       coalesce(CAST("LotSizeDimensions" AS VARCHAR), '') AS "LotSizeDimensions",
       coalesce(CAST("LotSizeArea" AS VARCHAR), '') AS "LotSizeArea",
       coalesce(CAST("MainLevelBedrooms" AS VARCHAR), '') AS "MainLevelBedrooms",
       coalesce(CASE WHEN "NewConstructionYN" THEN 'True' WHEN NOT "NewConstructionYN" THEN 'False' END, '') AS "NewConstructionYN",
       coalesce(CAST("GarageSpaces" AS VARCHAR), '') AS "GarageSpaces",
       coalesce(CAST("HighSchoolDistrict" AS VARCHAR), '') AS "HighSchoolDistrict",
       coalesce(CAST("PostalCode" AS VARCHAR), '') AS "PostalCode",
       coalesce(CAST("AssociationFee" AS VARCHAR), '') AS "AssociationFee",
       coalesce(CAST("LotSizeSquareFeet" AS VARCHAR), '') AS "LotSizeSquareFeet",
       coalesce(CAST("MiddleOrJuniorSchoolDistrict" AS VARCHAR), '') AS "MiddleOrJuniorSchoolDistrict",
       coalesce(CAST("OriginatingSystemName" AS VARCHAR), '') AS "OriginatingSystemName",
       coalesce(CAST("OriginatingSystemSubName" AS VARCHAR), '') AS "OriginatingSystemSubName"
  FROM property_records
) UNPIVOT INCLUDE NULLS (text FOR field IN ("BuyerAgentAOR", "ListAgentAOR", "Flooring", "ViewYN", "WaterfrontYN", "BasementYN", "PoolPrivateYN", "OriginalListPrice", "ListingKey", "CloseDate", "ClosePrice", "ListAgentFirstName", "ListAgentLastName", "Latitude", "Longitude", "UnparsedAddress", "PropertyType", "LivingArea", "ListPrice", "DaysOnMarket", "ListOfficeName", "BuyerOfficeName", "CoListOfficeName", "ListAgentFullName", "CoListAgentFirstName", "CoListAgentLastName", "BuyerAgentMlsId", "BuyerAgentFirstName", "BuyerAgentLastName", "FireplacesTotal", "AssociationFeeFrequency", "AboveGradeFinishedArea", "ListingKeyNumeric", "MLSAreaMajor", "TaxAnnualAmount", "CountyOrParish", "MlsStatus", "ElementarySchool", "AttachedGarageYN", "ParkingTotal", "BuilderName", "PropertySubType", "LotSizeAcres", "SubdivisionName", "BuyerOfficeAOR", "YearBuilt", "StreetNumberNumeric", "ListingId", "BathroomsTotalInteger", "City", "TaxYear", "BuildingAreaTotal", "BedroomsTotal", "ContractStatusChangeDate", "ElementarySchoolDistrict", "CoBuyerAgentFirstName", "PurchaseContractDate", "ListingContractDate", "BelowGradeFinishedArea", "BusinessType", "StateOrProvince", "CoveredSpaces", "MiddleOrJuniorSchool", "FireplaceYN", "Stories", "HighSchool", "Levels", "LotSizeDimensions", "LotSizeArea", "MainLevelBedrooms", "NewConstructionYN", "GarageSpaces", "HighSchoolDistrict", "PostalCode", "AssociationFee", "LotSizeSquareFeet", "MiddleOrJuniorSchoolDistrict", "OriginatingSystemName", "OriginatingSystemSubName"))
