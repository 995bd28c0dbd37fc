-- Every record in the 81-cell listings header order; the second cell of a doubled name is <name>.1.
  SELECT record_id, 1 AS cell, 'OriginalListPrice' AS field, CAST("OriginalListPrice" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 2 AS cell, 'ListingKey' AS field, CAST("ListingKey" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 3 AS cell, 'CloseDate' AS field, strftime("CloseDate", '%Y-%m-%d') AS value FROM property_records
UNION ALL
  SELECT record_id, 4 AS cell, 'ClosePrice' AS field, CAST("ClosePrice" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 5 AS cell, 'ListAgentFirstName' AS field, CAST("ListAgentFirstName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 6 AS cell, 'ListAgentLastName' AS field, CAST("ListAgentLastName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 7 AS cell, 'Latitude' AS field, CAST("Latitude" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 8 AS cell, 'Longitude' AS field, CAST("Longitude" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 9 AS cell, 'UnparsedAddress' AS field, CAST("UnparsedAddress" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 10 AS cell, 'PropertyType' AS field, CAST("PropertyType" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 11 AS cell, 'LivingArea' AS field, CAST("LivingArea" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 12 AS cell, 'ListPrice' AS field, CAST("ListPrice" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 13 AS cell, 'DaysOnMarket' AS field, CAST("DaysOnMarket" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 14 AS cell, 'ListOfficeName' AS field, CAST("ListOfficeName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 15 AS cell, 'BuyerOfficeName' AS field, CAST("BuyerOfficeName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 16 AS cell, 'CoListOfficeName' AS field, CAST("CoListOfficeName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 17 AS cell, 'ListAgentFullName' AS field, CAST("ListAgentFullName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 18 AS cell, 'CoListAgentFirstName' AS field, CAST("CoListAgentFirstName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 19 AS cell, 'CoListAgentLastName' AS field, CAST("CoListAgentLastName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 20 AS cell, 'BuyerAgentMlsId' AS field, CAST("BuyerAgentMlsId" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 21 AS cell, 'BuyerAgentFirstName' AS field, CAST("BuyerAgentFirstName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 22 AS cell, 'BuyerAgentLastName' AS field, CAST("BuyerAgentLastName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 23 AS cell, 'FireplacesTotal' AS field, CAST("FireplacesTotal" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 24 AS cell, 'AssociationFeeFrequency' AS field, CAST("AssociationFeeFrequency" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 25 AS cell, 'AboveGradeFinishedArea' AS field, CAST("AboveGradeFinishedArea" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 26 AS cell, 'ListingKeyNumeric' AS field, CAST("ListingKeyNumeric" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 27 AS cell, 'MLSAreaMajor' AS field, CAST("MLSAreaMajor" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 28 AS cell, 'TaxAnnualAmount' AS field, CAST("TaxAnnualAmount" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 29 AS cell, 'CountyOrParish' AS field, CAST("CountyOrParish" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 30 AS cell, 'PropertyType.1' AS field, CAST("PropertyType" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 31 AS cell, 'MlsStatus' AS field, CAST("MlsStatus" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 32 AS cell, 'ElementarySchool' AS field, CAST("ElementarySchool" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 33 AS cell, 'ListAgentFirstName.1' AS field, CAST("ListAgentFirstName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 34 AS cell, 'AttachedGarageYN' AS field, CASE WHEN "AttachedGarageYN" THEN 'True' WHEN NOT "AttachedGarageYN" THEN 'False' END AS value FROM property_records
UNION ALL
  SELECT record_id, 35 AS cell, 'ParkingTotal' AS field, CAST("ParkingTotal" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 36 AS cell, 'BuilderName' AS field, CAST("BuilderName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 37 AS cell, 'PropertySubType' AS field, CAST("PropertySubType" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 38 AS cell, 'LotSizeAcres' AS field, CAST("LotSizeAcres" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 39 AS cell, 'SubdivisionName' AS field, CAST("SubdivisionName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 40 AS cell, 'BuyerOfficeAOR' AS field, CAST("BuyerOfficeAOR" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 41 AS cell, 'YearBuilt' AS field, CAST("YearBuilt" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 42 AS cell, 'DaysOnMarket.1' AS field, CAST("DaysOnMarket" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 43 AS cell, 'StreetNumberNumeric' AS field, CAST("StreetNumberNumeric" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 44 AS cell, 'LivingArea.1' AS field, CAST("LivingArea" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 45 AS cell, 'ListingId' AS field, CAST("ListingId" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 46 AS cell, 'BathroomsTotalInteger' AS field, CAST("BathroomsTotalInteger" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 47 AS cell, 'City' AS field, CAST("City" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 48 AS cell, 'TaxYear' AS field, CAST("TaxYear" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 49 AS cell, 'BuildingAreaTotal' AS field, CAST("BuildingAreaTotal" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 50 AS cell, 'BedroomsTotal' AS field, CAST("BedroomsTotal" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 51 AS cell, 'ContractStatusChangeDate' AS field, strftime("ContractStatusChangeDate", '%Y-%m-%d') AS value FROM property_records
UNION ALL
  SELECT record_id, 52 AS cell, 'Longitude.1' AS field, CAST("Longitude" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 53 AS cell, 'ElementarySchoolDistrict' AS field, CAST("ElementarySchoolDistrict" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 54 AS cell, 'CoBuyerAgentFirstName' AS field, CAST("CoBuyerAgentFirstName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 55 AS cell, 'PurchaseContractDate' AS field, strftime("PurchaseContractDate", '%Y-%m-%d') AS value FROM property_records
UNION ALL
  SELECT record_id, 56 AS cell, 'ListingContractDate' AS field, strftime("ListingContractDate", '%Y-%m-%d') AS value FROM property_records
UNION ALL
  SELECT record_id, 57 AS cell, 'BelowGradeFinishedArea' AS field, CAST("BelowGradeFinishedArea" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 58 AS cell, 'BusinessType' AS field, CAST("BusinessType" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 59 AS cell, 'Latitude.1' AS field, CAST("Latitude" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 60 AS cell, 'ListPrice.1' AS field, CAST("ListPrice" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 61 AS cell, 'StateOrProvince' AS field, CAST("StateOrProvince" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 62 AS cell, 'CoveredSpaces' AS field, CAST("CoveredSpaces" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 63 AS cell, 'MiddleOrJuniorSchool' AS field, CAST("MiddleOrJuniorSchool" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 64 AS cell, 'FireplaceYN' AS field, CASE WHEN "FireplaceYN" THEN 'True' WHEN NOT "FireplaceYN" THEN 'False' END AS value FROM property_records
UNION ALL
  SELECT record_id, 65 AS cell, 'Stories' AS field, CAST("Stories" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 66 AS cell, 'HighSchool' AS field, CAST("HighSchool" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 67 AS cell, 'Levels' AS field, CAST("Levels" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 68 AS cell, 'ListAgentLastName.1' AS field, CAST("ListAgentLastName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 69 AS cell, 'CloseDate.1' AS field, strftime("CloseDate", '%Y-%m-%d') AS value FROM property_records
UNION ALL
  SELECT record_id, 70 AS cell, 'LotSizeDimensions' AS field, CAST("LotSizeDimensions" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 71 AS cell, 'LotSizeArea' AS field, CAST("LotSizeArea" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 72 AS cell, 'MainLevelBedrooms' AS field, CAST("MainLevelBedrooms" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 73 AS cell, 'NewConstructionYN' AS field, CASE WHEN "NewConstructionYN" THEN 'True' WHEN NOT "NewConstructionYN" THEN 'False' END AS value FROM property_records
UNION ALL
  SELECT record_id, 74 AS cell, 'GarageSpaces' AS field, CAST("GarageSpaces" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 75 AS cell, 'HighSchoolDistrict' AS field, CAST("HighSchoolDistrict" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 76 AS cell, 'PostalCode' AS field, CAST("PostalCode" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 77 AS cell, 'BuyerOfficeName.1' AS field, CAST("BuyerOfficeName" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 78 AS cell, 'AssociationFee' AS field, CAST("AssociationFee" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 79 AS cell, 'LotSizeSquareFeet' AS field, CAST("LotSizeSquareFeet" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 80 AS cell, 'MiddleOrJuniorSchoolDistrict' AS field, CAST("MiddleOrJuniorSchoolDistrict" AS VARCHAR) AS value FROM property_records
UNION ALL
  SELECT record_id, 81 AS cell, 'UnparsedAddress.1' AS field, CAST("UnparsedAddress" AS VARCHAR) AS value FROM property_records
