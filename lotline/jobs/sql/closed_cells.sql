-- Closed sales from {first} to before {end}, one row per record and sold field, as cell text.
SELECT * FROM (
  SELECT strftime(CloseDate, '%Y%m') AS period, record_id,
       CAST("BuyerAgentAOR" AS VARCHAR) AS "BuyerAgentAOR",
       CAST("ListAgentAOR" AS VARCHAR) AS "ListAgentAOR",
       CAST("Flooring" AS VARCHAR) AS "Flooring",
       CASE WHEN "ViewYN" THEN 'True' WHEN NOT "ViewYN" THEN 'False' END AS "ViewYN",
       CASE WHEN "WaterfrontYN" THEN 'True' WHEN NOT "WaterfrontYN" THEN 'False' END AS "WaterfrontYN",
       CASE WHEN "BasementYN" THEN 'True' WHEN NOT "BasementYN" THEN 'False' END AS "BasementYN",
       CASE WHEN "PoolPrivateYN" THEN 'True' WHEN NOT "PoolPrivateYN" THEN 'False' END AS "PoolPrivateYN",
       CAST("OriginalListPrice" AS VARCHAR) AS "OriginalListPrice",
       CAST("ListingKey" AS VARCHAR) AS "ListingKey",
       strftime("CloseDate", '%Y-%m-%d') AS "CloseDate",
       CAST("ClosePrice" AS VARCHAR) AS "ClosePrice",
       CAST("ListAgentFirstName" AS VARCHAR) AS "ListAgentFirstName",
       CAST("ListAgentLastName" AS VARCHAR) AS "ListAgentLastName",
       CAST("Latitude" AS VARCHAR) AS "Latitude",
       CAST("Longitude" AS VARCHAR) AS "Longitude",
       CAST("UnparsedAddress" AS VARCHAR) AS "UnparsedAddress",
       CAST("PropertyType" AS VARCHAR) AS "PropertyType",
       CAST("LivingArea" AS VARCHAR) AS "LivingArea",
       CAST("ListPrice" AS VARCHAR) AS "ListPrice",
       CAST("DaysOnMarket" AS VARCHAR) AS "DaysOnMarket",
       CAST("ListOfficeName" AS VARCHAR) AS "ListOfficeName",
       CAST("BuyerOfficeName" AS VARCHAR) AS "BuyerOfficeName",
       CAST("CoListOfficeName" AS VARCHAR) AS "CoListOfficeName",
       CAST("ListAgentFullName" AS VARCHAR) AS "ListAgentFullName",
       CAST("CoListAgentFirstName" AS VARCHAR) AS "CoListAgentFirstName",
       CAST("CoListAgentLastName" AS VARCHAR) AS "CoListAgentLastName",
       CAST("BuyerAgentMlsId" AS VARCHAR) AS "BuyerAgentMlsId",
       CAST("BuyerAgentFirstName" AS VARCHAR) AS "BuyerAgentFirstName",
       CAST("BuyerAgentLastName" AS VARCHAR) AS "BuyerAgentLastName",
       CAST("FireplacesTotal" AS VARCHAR) AS "FireplacesTotal",
       CAST("AssociationFeeFrequency" AS VARCHAR) AS "AssociationFeeFrequency",
       CAST("AboveGradeFinishedArea" AS VARCHAR) AS "AboveGradeFinishedArea",
       CAST("ListingKeyNumeric" AS VARCHAR) AS "ListingKeyNumeric",
       CAST("MLSAreaMajor" AS VARCHAR) AS "MLSAreaMajor",
       CAST("TaxAnnualAmount" AS VARCHAR) AS "TaxAnnualAmount",
       CAST("CountyOrParish" AS VARCHAR) AS "CountyOrParish",
       CAST("MlsStatus" AS VARCHAR) AS "MlsStatus",
       CAST("ElementarySchool" AS VARCHAR) AS "ElementarySchool",
       CASE WHEN "AttachedGarageYN" THEN 'True' WHEN NOT "AttachedGarageYN" THEN 'False' END AS "AttachedGarageYN",
       CAST("ParkingTotal" AS VARCHAR) AS "ParkingTotal",
       CAST("BuilderName" AS VARCHAR) AS "BuilderName",
       CAST("PropertySubType" AS VARCHAR) AS "PropertySubType",
       CAST("LotSizeAcres" AS VARCHAR) AS "LotSizeAcres",
       CAST("SubdivisionName" AS VARCHAR) AS "SubdivisionName",
       CAST("BuyerOfficeAOR" AS VARCHAR) AS "BuyerOfficeAOR",
       CAST("YearBuilt" AS VARCHAR) AS "YearBuilt",
       CAST("StreetNumberNumeric" AS VARCHAR) AS "StreetNumberNumeric",
       CAST("ListingId" AS VARCHAR) AS "ListingId",
       CAST("BathroomsTotalInteger" AS VARCHAR) AS "BathroomsTotalInteger",
       CAST("City" AS VARCHAR) AS "City",
       CAST("TaxYear" AS VARCHAR) AS "TaxYear",
       CAST("BuildingAreaTotal" AS VARCHAR) AS "BuildingAreaTotal",
       CAST("BedroomsTotal" AS VARCHAR) AS "BedroomsTotal",
       strftime("ContractStatusChangeDate", '%Y-%m-%d') AS "ContractStatusChangeDate",
       CAST("ElementarySchoolDistrict" AS VARCHAR) AS "ElementarySchoolDistrict",
       CAST("CoBuyerAgentFirstName" AS VARCHAR) AS "CoBuyerAgentFirstName",
       strftime("PurchaseContractDate", '%Y-%m-%d') AS "PurchaseContractDate",
       strftime("ListingContractDate", '%Y-%m-%d') AS "ListingContractDate",
       CAST("BelowGradeFinishedArea" AS VARCHAR) AS "BelowGradeFinishedArea",
       CAST("BusinessType" AS VARCHAR) AS "BusinessType",
       CAST("StateOrProvince" AS VARCHAR) AS "StateOrProvince",
       CAST("CoveredSpaces" AS VARCHAR) AS "CoveredSpaces",
       CAST("MiddleOrJuniorSchool" AS VARCHAR) AS "MiddleOrJuniorSchool",
       CASE WHEN "FireplaceYN" THEN 'True' WHEN NOT "FireplaceYN" THEN 'False' END AS "FireplaceYN",
       CAST("Stories" AS VARCHAR) AS "Stories",
       CAST("HighSchool" AS VARCHAR) AS "HighSchool",
       CAST("Levels" AS VARCHAR) AS "Levels",
       CAST("LotSizeDimensions" AS VARCHAR) AS "LotSizeDimensions",
       CAST("LotSizeArea" AS VARCHAR) AS "LotSizeArea",
       CAST("MainLevelBedrooms" AS VARCHAR) AS "MainLevelBedrooms",
       CASE WHEN "NewConstructionYN" THEN 'True' WHEN NOT "NewConstructionYN" THEN 'False' END AS "NewConstructionYN",
       CAST("GarageSpaces" AS VARCHAR) AS "GarageSpaces",
       CAST("HighSchoolDistrict" AS VARCHAR) AS "HighSchoolDistrict",
       CAST("PostalCode" AS VARCHAR) AS "PostalCode",
       CAST("AssociationFee" AS VARCHAR) AS "AssociationFee",
       CAST("LotSizeSquareFeet" AS VARCHAR) AS "LotSizeSquareFeet",
       CAST("MiddleOrJuniorSchoolDistrict" AS VARCHAR) AS "MiddleOrJuniorSchoolDistrict",
       CAST("OriginatingSystemName" AS VARCHAR) AS "OriginatingSystemName",
       CAST("OriginatingSystemSubName" AS VARCHAR) AS "OriginatingSystemSubName"
  FROM property_records
  WHERE MlsStatus = 'Closed' AND CloseDate >= DATE '{first}' AND CloseDate < DATE '{end}'
  
) UNPIVOT INCLUDE NULLS (value FOR field IN ("BuyerAgentAOR", "ListAgentAOR", "Flooring", "ViewYN", "WaterfrontYN", "BasementYN", "PoolPrivateYN", "OriginalListPrice", "ListingKey", "CloseDate", "ClosePrice", "ListAgentFirstName", "ListAgentLastName", "Latitude", "Longitude", "UnparsedAddress", "PropertyType", "LivingArea", "ListPrice", "DaysOnMarket", "ListOfficeName", "BuyerOfficeName", "CoListOfficeName", "ListAgentFullName", "CoListAgentFirstName", "CoListAgentLastName", "BuyerAgentMlsId", "BuyerAgentFirstName", "BuyerAgentLastName", "FireplacesTotal", "AssociationFeeFrequency", "AboveGradeFinishedArea", "ListingKeyNumeric", "MLSAreaMajor", "TaxAnnualAmount", "CountyOrParish", "MlsStatus", "ElementarySchool", "AttachedGarageYN", "ParkingTotal", "BuilderName", "PropertySubType", "LotSizeAcres", "SubdivisionName", "BuyerOfficeAOR", "YearBuilt", "StreetNumberNumeric", "ListingId", "BathroomsTotalInteger", "City", "TaxYear", "BuildingAreaTotal", "BedroomsTotal", "ContractStatusChangeDate", "ElementarySchoolDistrict", "CoBuyerAgentFirstName", "PurchaseContractDate", "ListingContractDate", "BelowGradeFinishedArea", "BusinessType", "StateOrProvince", "CoveredSpaces", "MiddleOrJuniorSchool", "FireplaceYN", "Stories", "HighSchool", "Levels", "LotSizeDimensions", "LotSizeArea", "MainLevelBedrooms", "NewConstructionYN", "GarageSpaces", "HighSchoolDistrict", "PostalCode", "AssociationFee", "LotSizeSquareFeet", "MiddleOrJuniorSchoolDistrict", "OriginatingSystemName", "OriginatingSystemSubName"))
